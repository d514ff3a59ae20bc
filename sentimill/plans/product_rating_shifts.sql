-- Per product, where the running sum of scores is farthest from an even growth.
WITH {labelled},
scored AS (
  SELECT product_id, review_time, score,
         row_number() OVER w AS k, sum(score) OVER w AS s,
         lead(review_time) OVER w AS shifted_at,
         count(*) OVER p AS n, sum(score) OVER p AS total, stddev_pop(score) OVER p AS spread
  FROM labelled WHERE review_time IS NOT NULL AND score BETWEEN 1 AND 5
  WINDOW w AS (PARTITION BY product_id ORDER BY review_time, review_id ROWS UNBOUNDED PRECEDING),
         p AS (PARTITION BY product_id)
),
best AS (
  SELECT *, abs(n * s - k * total) AS distance FROM scored WHERE n >= 20 AND k < n
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY abs(n * s - k * total) DESC, k) = 1
)
SELECT product_id, n AS reviews,
       CASE WHEN distance > 0 THEN shifted_at END AS shifted_at,
       CASE WHEN distance > 0 THEN s / k END AS mean_before,
       CASE WHEN distance > 0 THEN (total - s) / (n - k) END AS mean_after,
       CASE WHEN distance > 0 THEN distance / n / (spread * sqrt(n)) ELSE 0 END AS strength,
       distance > 0 AND distance / n / (spread * sqrt(n)) > 1.63 AS significant
FROM best
