-- Reviews per month of writing and label.
WITH {labelled}
SELECT CAST(date_trunc('month', review_time) AS DATE) AS month, label, count(*) AS n
FROM labelled GROUP BY 1, 2
