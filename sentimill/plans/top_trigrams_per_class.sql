-- The 100 most frequent light-cleaned trigrams per class.
WITH {labelled}, {normalized},
grams AS (
  SELECT label, unnest(list_transform(range(1, len(filtered) - 1),
                lambda i: filtered[i] || ' ' || filtered[i + 1] || ' ' || filtered[i + 2])) AS gram
  FROM normalized
),
pieces AS (SELECT label, unnest(string_split(gram, ',')) AS piece FROM grams),
cleaned AS (SELECT label, trim(piece) AS phrase FROM pieces WHERE NOT contains(piece, '/><br')),
counts AS (SELECT label, phrase, count(*) AS n FROM cleaned WHERE contains(phrase, ' ') GROUP BY label, phrase),
ranked AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY n DESC, phrase) AS rk FROM counts)
SELECT label, phrase, n FROM ranked WHERE rk <= 100
