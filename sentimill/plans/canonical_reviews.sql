-- One row per review: parsed score and sentiment label.
WITH {labelled}
SELECT review_id, product_id, user_id, profile_name, helpful_yes, helpful_total, score, label,
       review_time, summary, text, received_at
FROM labelled
