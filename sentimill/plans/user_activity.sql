-- Per reviewer activity.
WITH {labelled}
SELECT user_id, count(*) AS reviews, count(DISTINCT product_id) AS products, avg(score) AS mean_score,
       sum(label) / count(*) AS positive_share, min(review_time) AS first_review, max(review_time) AS last_review
FROM labelled GROUP BY user_id
