-- The 100 most frequent non-empty filtered tokens per class.
WITH {labelled}, {normalized},
terms AS (SELECT label, unnest(filtered) AS term FROM normalized),
counts AS (SELECT label, term, count(*) AS n FROM terms WHERE term <> '' GROUP BY label, term),
ranked AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY n DESC, term) AS rank FROM counts)
SELECT label, CAST(rank AS INTEGER) AS rank, term, n FROM ranked WHERE rank <= 100
