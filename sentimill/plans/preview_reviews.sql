-- The 20 labelled reviews with the smallest ids.
WITH {labelled}
SELECT review_id, text, score, label FROM labelled ORDER BY review_id LIMIT 20
