-- Every version of every review with its validity interval.
WITH v AS (
  SELECT review_id, received_at AS valid_from, 0 AS src, CAST(NULL AS BIGINT) AS change_id, false AS deleted,
         score, text, helpful_yes, helpful_total
  FROM (SELECT DISTINCT * FROM food_reviews)
  UNION ALL
  SELECT review_id, changed_at, 1, change_id, op = 'delete',
         CASE WHEN op = 'delete' THEN NULL ELSE score END,
         CASE WHEN op = 'delete' THEN NULL ELSE text END,
         CASE WHEN op = 'delete' THEN NULL ELSE helpful_yes END,
         CASE WHEN op = 'delete' THEN NULL ELSE helpful_total END
  FROM (SELECT DISTINCT * FROM review_changes)
)
SELECT review_id, CAST(row_number() OVER w AS INTEGER) AS version, valid_from, lead(valid_from) OVER w AS valid_to,
       deleted, change_id, score, text, helpful_yes, helpful_total
FROM v
WINDOW w AS (PARTITION BY review_id ORDER BY valid_from, src, change_id)
