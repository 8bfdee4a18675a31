WITH cases AS (SELECT model_name AS segment, is_fraud, score FROM $logged_cases)
SELECT segment AS model_name, tn, fp, fn, tp, accuracy, "precision", recall, f1, false_positive_rate
FROM $case_metrics
