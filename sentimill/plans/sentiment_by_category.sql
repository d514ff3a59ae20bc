-- Per normalised category: reviews, products, positives, positive share, mean score.
WITH {labelled},
cat AS (
  SELECT product_id, regexp_replace(lower(trim(category)), ' */ *', '/', 'g') AS category FROM products
)
SELECT c.category, count(*) AS reviews, count(DISTINCT l.product_id) AS products,
       sum(l.label)::BIGINT AS positives, sum(l.label) / count(*) AS positive_share, avg(l.score) AS mean_score
FROM labelled l LEFT JOIN cat c ON l.product_id = c.product_id
GROUP BY c.category
