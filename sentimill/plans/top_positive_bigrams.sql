-- The 100 most frequent strict-cleaned bigrams of positive reviews.
WITH {labelled}, {normalized},
grams AS (
  SELECT unnest(list_transform(range(1, len(filtered)), lambda i: filtered[i] || ' ' || filtered[i + 1])) AS gram
  FROM normalized WHERE label = 1
),
pieces AS (SELECT unnest(string_split(gram, ',')) AS piece FROM grams),
cleaned AS (
  SELECT trim(regexp_replace(regexp_replace(trim(piece), '^[^A-Za-z0-9 ]+', ''), '[^A-Za-z0-9 ]+$', '')) AS phrase
  FROM pieces
  WHERE NOT (contains(piece, '/><') OR contains(piece, 'br') OR contains(piece, '<') OR contains(piece, '/>'))
)
SELECT phrase, count(*) AS n FROM cleaned WHERE contains(phrase, ' ')
GROUP BY phrase ORDER BY n DESC, phrase LIMIT 100
