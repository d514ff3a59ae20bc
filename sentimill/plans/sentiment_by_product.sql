-- Per product: reviews, positives, positive share, scored reviews and mean score.
WITH {labelled}
SELECT product_id, count(*) AS reviews, sum(label)::BIGINT AS positives,
       sum(label) / count(*) AS positive_share, count(score) AS scored, avg(score) AS mean_score
FROM labelled GROUP BY product_id
