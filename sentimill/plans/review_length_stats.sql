-- Token counts per class before and after stop-word removal.
WITH {labelled}, {normalized}
SELECT label, count(*) AS reviews,
       sum(CASE WHEN len(list_filter(tokens, lambda t: t <> '')) = 0 THEN 1 ELSE 0 END)::BIGINT AS empty_reviews,
       CAST(min(len(tokens)) AS INTEGER) AS min_tokens, CAST(max(len(tokens)) AS INTEGER) AS max_tokens,
       avg(len(tokens)) AS mean_tokens, avg(len(filtered)) AS mean_filtered,
       sum(len(tokens))::BIGINT AS total_tokens
FROM normalized GROUP BY label
