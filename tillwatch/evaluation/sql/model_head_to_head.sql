WITH verdicts AS (
    SELECT model_name, row_id, is_fraud, (score > 0.5)::INTEGER = is_fraud AS is_right
    FROM $final_decisions
    WHERE is_fraud IN (0, 1)
)
SELECT a.model_name AS model_a, b.model_name AS model_b,
       count(*) AS n_shared,
       count(*) FILTER (a.is_right AND b.is_right) AS both_right,
       count(*) FILTER (a.is_right > b.is_right) AS only_a_right,
       count(*) FILTER (a.is_right < b.is_right) AS only_b_right,
       count(*) FILTER (NOT (a.is_right OR b.is_right)) AS both_wrong,
       count(*) FILTER (a.is_right > b.is_right AND a.is_fraud = 1) AS frauds_only_a,
       count(*) FILTER (a.is_right < b.is_right AND a.is_fraud = 1) AS frauds_only_b
FROM verdicts AS a JOIN verdicts AS b ON a.row_id = b.row_id AND a.model_name < b.model_name
GROUP BY ALL
