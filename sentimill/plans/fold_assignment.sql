-- Ten folds from md5('42:' || review_id) and each fold's class balance.
WITH {labelled},
f AS (
  SELECT label, CAST(CAST(('0x' || substr(md5('42:' || CAST(review_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 10 AS INTEGER) AS fold
  FROM labelled
)
SELECT fold, count(*) AS reviews, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END)::BIGINT AS positives,
       sum(CASE WHEN label = 0 THEN 1 ELSE 0 END)::BIGINT AS negatives,
       sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) > 0 AND sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) > 0 AS usable
FROM f GROUP BY fold
