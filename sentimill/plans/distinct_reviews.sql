-- Review records with redeliveries removed.
SELECT DISTINCT * FROM food_reviews
