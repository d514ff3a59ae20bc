-- Top 100 phrases per class (positive strict, negative light), words joined by underscores.
WITH {labelled}, {normalized},
grams AS (
  SELECT label, unnest(list_transform(range(1, len(filtered)), lambda i: filtered[i] || ' ' || filtered[i + 1])) AS gram
  FROM normalized
),
pieces AS (SELECT label, unnest(string_split(gram, ',')) AS piece FROM grams),
strict AS (
  SELECT label, trim(regexp_replace(regexp_replace(trim(piece), '^[^A-Za-z0-9 ]+', ''), '[^A-Za-z0-9 ]+$', '')) AS phrase
  FROM pieces
  WHERE label = 1 AND NOT (contains(piece, '/><') OR contains(piece, 'br') OR contains(piece, '<') OR contains(piece, '/>'))
),
light AS (SELECT label, trim(piece) AS phrase FROM pieces WHERE label = 0 AND NOT contains(piece, '/><br')),
occ AS (SELECT * FROM strict UNION ALL SELECT * FROM light),
kept AS (SELECT label, phrase FROM occ WHERE contains(phrase, ' ') AND len(string_split(phrase, ' ')) >= 2),
counts AS (SELECT label, replace(phrase, ' ', '_') AS phrase, count(*) AS n FROM kept GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY n DESC, phrase) AS rk FROM counts)
SELECT label, phrase, n FROM ranked WHERE rk <= 100
