-- The review table with the change feed merged: latest change per review wins.
WITH base AS (SELECT DISTINCT * FROM food_reviews),
win AS (
  SELECT * FROM (SELECT DISTINCT * FROM review_changes)
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT coalesce(b.review_id, w.review_id) AS review_id,
       CASE WHEN w.op IS NULL THEN b.product_id ELSE w.product_id END AS product_id,
       CASE WHEN w.op IS NULL THEN b.user_id ELSE w.user_id END AS user_id,
       CASE WHEN w.op IS NULL THEN b.profile_name ELSE w.profile_name END AS profile_name,
       CASE WHEN w.op IS NULL THEN b.helpful_yes ELSE w.helpful_yes END AS helpful_yes,
       CASE WHEN w.op IS NULL THEN b.helpful_total ELSE w.helpful_total END AS helpful_total,
       CASE WHEN w.op IS NULL THEN b.score ELSE w.score END AS score,
       CASE WHEN w.op IS NULL THEN b.review_time ELSE w.review_time END AS review_time,
       CASE WHEN w.op IS NULL THEN b.summary ELSE w.summary END AS summary,
       CASE WHEN w.op IS NULL THEN b.text ELSE w.text END AS text,
       b.received_at
FROM base b FULL OUTER JOIN win w ON b.review_id = w.review_id
WHERE w.op IS NULL OR w.op <> 'delete'
