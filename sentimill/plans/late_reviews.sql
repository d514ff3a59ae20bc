-- Reviews whose day of writing had closed, by the watermark, before they arrived.
WITH reviews AS (
  SELECT DISTINCT * FROM food_reviews
), days AS (
  SELECT CAST(received_at AS DATE) AS day, max(CASE WHEN review_time <= received_at THEN review_time END) AS latest
  FROM reviews WHERE received_at IS NOT NULL GROUP BY 1
), marks AS (
  SELECT day, max(latest) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 DAY AS watermark
  FROM days
)
SELECT r.*, m.watermark
FROM reviews r JOIN marks m ON CAST(r.received_at AS DATE) = m.day
WHERE CAST(r.review_time AS DATE) + INTERVAL 1 DAY <= m.watermark
