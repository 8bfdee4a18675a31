SELECT model_name, budget_per_10000,
       min(threshold) FILTER (is_affordable) AS threshold,
       coalesce(arg_min(tp, threshold) FILTER (is_affordable), 0) AS tp,
       coalesce(arg_min(fp, threshold) FILTER (is_affordable), 0) AS fp,
       coalesce(arg_min(recall, threshold) FILTER (is_affordable), 0) AS recall
FROM (
    SELECT *,
           10000 * fp <= budget_per_10000 * max(fp) OVER (PARTITION BY model_name) AS is_affordable
    FROM (SELECT *, unnest([8, 50, 100]) AS budget_per_10000 FROM $threshold_curve)
)
GROUP BY model_name, budget_per_10000
