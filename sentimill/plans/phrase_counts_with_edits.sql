-- Phrase counts over the review table into which all changes have been merged.
WITH food_reviews AS (
{sql:reviews_upsert}
)
SELECT * FROM (
{sql:phrase_counts_by_class}
)
