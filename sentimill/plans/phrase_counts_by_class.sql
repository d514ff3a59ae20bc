-- Phrase counts for both classes under both cleanup profiles.
WITH {labelled}, {normalized},
grams AS (
  SELECT label, unnest(list_transform(range(1, len(filtered)), lambda i: filtered[i] || ' ' || filtered[i + 1])) AS gram
  FROM normalized
),
pieces AS (SELECT label, unnest(string_split(gram, ',')) AS piece FROM grams),
strict AS (
  SELECT label, 'strict' AS profile,
         trim(regexp_replace(regexp_replace(trim(piece), '^[^A-Za-z0-9 ]+', ''), '[^A-Za-z0-9 ]+$', '')) AS phrase
  FROM pieces
  WHERE NOT (contains(piece, '/><') OR contains(piece, 'br') OR contains(piece, '<') OR contains(piece, '/>'))
),
light AS (SELECT label, 'light' AS profile, trim(piece) AS phrase FROM pieces WHERE NOT contains(piece, '/><br')),
occ AS (SELECT * FROM strict UNION ALL SELECT * FROM light)
SELECT label, profile, phrase, count(*) AS n FROM occ WHERE contains(phrase, ' ')
GROUP BY label, profile, phrase
