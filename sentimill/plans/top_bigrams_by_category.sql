-- Top ten strict-cleaned phrases per normalised category and class.
WITH {labelled}, {normalized},
cat AS (SELECT product_id, regexp_replace(lower(trim(category)), ' */ *', '/', 'g') AS category FROM products),
grams AS (
  SELECT c.category, n.label,
         unnest(list_transform(range(1, len(n.filtered)), lambda i: n.filtered[i] || ' ' || n.filtered[i + 1])) AS gram
  FROM normalized n LEFT JOIN cat c ON n.product_id = c.product_id
),
pieces AS (SELECT category, label, unnest(string_split(gram, ',')) AS piece FROM grams),
cleaned AS (
  SELECT category, label,
         trim(regexp_replace(regexp_replace(trim(piece), '^[^A-Za-z0-9 ]+', ''), '[^A-Za-z0-9 ]+$', '')) AS phrase
  FROM pieces
  WHERE NOT (contains(piece, '/><') OR contains(piece, 'br') OR contains(piece, '<') OR contains(piece, '/>'))
),
counts AS (SELECT category, label, phrase, count(*) AS n FROM cleaned WHERE contains(phrase, ' ') GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY category, label ORDER BY n DESC, phrase) AS rk FROM counts)
SELECT category, label, phrase, n FROM ranked WHERE rk <= 10
