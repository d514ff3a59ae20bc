-- Monthly occurrences of the overall top 100 strict positive phrases.
WITH {labelled}, {normalized},
grams AS (
  SELECT review_time, unnest(list_transform(range(1, len(filtered)), lambda i: filtered[i] || ' ' || filtered[i + 1])) AS gram
  FROM normalized WHERE label = 1
),
pieces AS (SELECT review_time, unnest(string_split(gram, ',')) AS piece FROM grams),
cleaned AS (
  SELECT review_time, trim(regexp_replace(regexp_replace(trim(piece), '^[^A-Za-z0-9 ]+', ''), '[^A-Za-z0-9 ]+$', '')) AS phrase
  FROM pieces
  WHERE NOT (contains(piece, '/><') OR contains(piece, 'br') OR contains(piece, '<') OR contains(piece, '/>'))
),
occ AS (SELECT * FROM cleaned WHERE contains(phrase, ' ')),
top AS (SELECT phrase FROM occ GROUP BY phrase ORDER BY count(*) DESC, phrase LIMIT 100)
SELECT o.phrase, CAST(date_trunc('month', o.review_time) AS DATE) AS month, count(*) AS n
FROM occ o JOIN top t ON o.phrase = t.phrase
WHERE o.review_time IS NOT NULL
GROUP BY 1, 2
