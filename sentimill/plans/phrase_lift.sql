-- Log ratio of a light-profile phrase's share of positive vs negative occurrences.
WITH {labelled}, {normalized},
grams AS (
  SELECT label, unnest(list_transform(range(1, len(filtered)), lambda i: filtered[i] || ' ' || filtered[i + 1])) AS gram
  FROM normalized
),
pieces AS (SELECT label, unnest(string_split(gram, ',')) AS piece FROM grams),
cleaned AS (SELECT label, trim(piece) AS phrase FROM pieces WHERE NOT contains(piece, '/><br')),
occ AS (SELECT * FROM cleaned WHERE contains(phrase, ' ')),
per AS (
  SELECT phrase, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END)::BIGINT AS n1,
         sum(CASE WHEN label = 0 THEN 1 ELSE 0 END)::BIGINT AS n0
  FROM occ GROUP BY phrase
),
tot AS (
  SELECT sum(CASE WHEN label = 1 THEN 1 ELSE 0 END)::BIGINT AS t1,
         sum(CASE WHEN label = 0 THEN 1 ELSE 0 END)::BIGINT AS t0
  FROM occ
)
SELECT phrase, n1, n0, ln(((n1 + 1) / (t1 + 1)) / ((n0 + 1) / (t0 + 1))) AS lift
FROM per, tot WHERE n1 + n0 >= 20
