-- For the top positive (strict) and negative (light) phrases: occurrences, reviews and products.
WITH {labelled}, {normalized},
grams AS (
  SELECT review_id, product_id, label,
         unnest(list_transform(range(1, len(filtered)), lambda i: filtered[i] || ' ' || filtered[i + 1])) AS gram
  FROM normalized
),
pieces AS (SELECT review_id, product_id, label, unnest(string_split(gram, ',')) AS piece FROM grams),
pos AS (
  SELECT review_id, product_id, 1 AS label,
         trim(regexp_replace(regexp_replace(trim(piece), '^[^A-Za-z0-9 ]+', ''), '[^A-Za-z0-9 ]+$', '')) AS phrase
  FROM pieces
  WHERE label = 1 AND NOT (contains(piece, '/><') OR contains(piece, 'br') OR contains(piece, '<') OR contains(piece, '/>'))
),
neg AS (SELECT review_id, product_id, 0 AS label, trim(piece) AS phrase FROM pieces WHERE label = 0 AND NOT contains(piece, '/><br')),
occ AS (SELECT * FROM pos UNION ALL SELECT * FROM neg),
kept AS (SELECT * FROM occ WHERE contains(phrase, ' ')),
stats AS (
  SELECT label, phrase, count(*) AS n, count(DISTINCT review_id) AS reviews, count(DISTINCT product_id) AS products
  FROM kept GROUP BY label, phrase
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY n DESC, phrase) AS rk FROM stats)
SELECT CAST(label AS INTEGER) AS label, phrase, n, reviews, products FROM ranked WHERE rk <= 100
