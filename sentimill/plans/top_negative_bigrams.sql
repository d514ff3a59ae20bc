-- The 100 most frequent light-cleaned bigrams of negative reviews.
WITH {labelled}, {normalized},
grams AS (
  SELECT unnest(list_transform(range(1, len(filtered)), lambda i: filtered[i] || ' ' || filtered[i + 1])) AS gram
  FROM normalized WHERE label = 0
),
pieces AS (SELECT unnest(string_split(gram, ',')) AS piece FROM grams),
cleaned AS (SELECT trim(piece) AS phrase FROM pieces WHERE NOT contains(piece, '/><br'))
SELECT phrase, count(*) AS n FROM cleaned WHERE contains(phrase, ' ')
GROUP BY phrase ORDER BY n DESC, phrase LIMIT 100
