-- Exact ROC AUC of the helpfulness ratio against the label (rank-sum, ties count one half).
WITH {labelled},
s AS (
  SELECT label, coalesce(CASE WHEN helpful_total IS NULL OR helpful_total = 0 THEN 0.0
                              ELSE helpful_yes / helpful_total END, 0.0) AS score
  FROM labelled
),
r AS (
  SELECT label, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2.0 AS avg_rank FROM s
),
t AS (
  SELECT sum(CASE WHEN label = 1 THEN avg_rank ELSE 0 END) AS rank_sum,
         sum(CASE WHEN label = 1 THEN 1 ELSE 0 END)::BIGINT AS positives,
         sum(CASE WHEN label = 0 THEN 1 ELSE 0 END)::BIGINT AS negatives
  FROM r
)
SELECT CASE WHEN positives = 0 OR negatives = 0 THEN NULL
            ELSE (rank_sum - positives * (positives + 1) / 2.0) / (positives * negatives) END AS auc,
       positives, negatives
FROM t
