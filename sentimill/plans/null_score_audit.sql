-- Reviews whose score does not parse, with the raw score text.
SELECT DISTINCT review_id, score AS raw_score, CAST(0 AS INTEGER) AS label
FROM food_reviews
WHERE TRY_CAST(NULLIF(regexp_extract(score, '{score_re}', 1), '') AS INTEGER) IS NULL
