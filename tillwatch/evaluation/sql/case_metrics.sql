-- All metrics per "segment" of the table "cases". ROC-AUC comes from the frauds' mean ranks.
SELECT segment,
       count(*) AS n_rows,
       count(*) FILTER (is_fraud = 0 AND score <= 0.5) AS tn,
       count(*) FILTER (is_fraud = 0 AND score > 0.5) AS fp,
       count(*) FILTER (is_fraud = 1 AND score <= 0.5) AS fn,
       count(*) FILTER (is_fraud = 1 AND score > 0.5) AS tp,
       (tp + tn) / n_rows AS accuracy,
       tp / greatest(tp + fp, 1) AS "precision",
       tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
       fp / greatest(fp + tn, 1) AS false_positive_rate,
       (avg(mid_rank) FILTER (is_fraud = 1) - (tp + fn + 1) / 2) / nullif(tn + fp, 0) AS roc_auc
FROM (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM cases
    WINDOW by_score AS (PARTITION BY segment ORDER BY score)
)
GROUP BY segment
