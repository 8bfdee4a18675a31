SELECT model_name, threshold, tp, fp,
       tp / greatest(max(tp) OVER model, 1) AS recall,
       fp / greatest(max(fp) OVER model, 1) AS false_positive_rate,
       tp / (tp + fp) AS "precision",
       f1,
       row_number() OVER (model ORDER BY f1 DESC, threshold DESC) = 1 AS is_best_f1
FROM (
    SELECT DISTINCT model_name, score AS threshold,
           sum(is_fraud) OVER at_or_above::BIGINT AS tp,
           sum(1 - is_fraud) OVER at_or_above::BIGINT AS fp,
           2 * tp / (tp + fp + sum(is_fraud) OVER (PARTITION BY model_name)) AS f1
    FROM $logged_cases
    WINDOW at_or_above AS (PARTITION BY model_name ORDER BY score DESC)
)
WINDOW model AS (PARTITION BY model_name)
