-- Per arrival month: rows, late rows, largest delay in whole days, undated rows.
WITH d AS (SELECT DISTINCT review_id, review_time, received_at FROM food_reviews),
e AS (SELECT *, epoch_us(received_at) - epoch_us(review_time) AS delay_us FROM d)
SELECT CAST(date_trunc('month', received_at) AS DATE) AS month, count(*) AS rows,
       sum(CASE WHEN delay_us > 2 * 86400000000 THEN 1 ELSE 0 END)::BIGINT AS late,
       max(CAST(trunc(delay_us / 86400000000.0) AS BIGINT)) AS max_delay_days,
       sum(CASE WHEN review_time IS NULL THEN 1 ELSE 0 END)::BIGINT AS undated
FROM e GROUP BY 1
