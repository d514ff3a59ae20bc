-- Same user and exact text under two or more products.
WITH {labelled}
SELECT user_id, text, count(DISTINCT review_id) AS reviews, count(DISTINCT product_id) AS products,
       min(review_id) AS first_review_id
FROM labelled
WHERE text IS NOT NULL AND regexp_replace(text, '{ws}', '', 'g') <> ''
GROUP BY user_id, text
HAVING count(DISTINCT product_id) >= 2
