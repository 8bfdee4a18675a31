WITH cases AS (SELECT model_name AS segment, is_fraud, score FROM $logged_cases)
SELECT segment AS model_name, n_rows AS n_cases, f1, roc_auc,
       (f1 + roc_auc) / 2 AS combo_score,
       row_number() OVER (ORDER BY combo_score DESC NULLS LAST, segment)::INTEGER AS place,
       place = 1 AND combo_score IS NOT NULL AS is_best
FROM $case_metrics
