-- Top five light-cleaned phrases of each product's negative reviews.
WITH {labelled}, {normalized},
grams AS (
  SELECT product_id, unnest(list_transform(range(1, len(filtered)), lambda i: filtered[i] || ' ' || filtered[i + 1])) AS gram
  FROM normalized WHERE label = 0
),
pieces AS (SELECT product_id, unnest(string_split(gram, ',')) AS piece FROM grams),
cleaned AS (SELECT product_id, trim(piece) AS phrase FROM pieces WHERE NOT contains(piece, '/><br')),
counts AS (SELECT product_id, phrase, count(*) AS n FROM cleaned WHERE contains(phrase, ' ') GROUP BY product_id, phrase),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY n DESC, phrase) AS rk FROM counts)
SELECT product_id, phrase, n FROM ranked WHERE rk <= 5
