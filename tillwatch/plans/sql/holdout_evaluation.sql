WITH inputs AS (
    SELECT * FROM $model_inputs
    WHERE model_name = 'forest_2022' AND dataset = 'test' AND means = 'own' AND is_fraud IN (0, 1)
),
cases AS (SELECT 'all' AS segment, is_fraud, score FROM $tree_scores)
SELECT coalesce(COLUMNS(* EXCLUDE (segment, false_positive_rate, roc_auc)), 0), roc_auc
FROM (SELECT 'all' AS segment) LEFT JOIN $case_metrics USING (segment)
