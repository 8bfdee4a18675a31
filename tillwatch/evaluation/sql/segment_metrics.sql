WITH cases AS (
    SELECT is_fraud, score,
           unnest([
               [model_name, 'category', category],
               [model_name, 'age_group', age_group],
               [model_name, 'month', strftime(trans_date_trans_time, '%Y-%m')]
           ]) AS segment
    FROM $logged_cases
)
SELECT segment[1] AS model_name, segment[2] AS dimension, segment[3] AS bucket,
       tn, fp, fn, tp, f1, roc_auc
FROM $case_metrics
