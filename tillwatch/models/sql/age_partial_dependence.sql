WITH inputs AS (
    SELECT * FROM $model_inputs
    WHERE model_name = 'forest_2022' AND dataset = 'test' AND means = 'varied'
),
settings AS (
    SELECT age, unnest([0, 1]) AS is_night FROM (SELECT unnest([20, 35, 50, 65, 80]) AS age)
)
SELECT age, is_night,
       count(score) AS n_rows, avg(score) AS mean_score, count(*) FILTER (score > 0.5) AS alerts
FROM settings LEFT JOIN $tree_scores USING (age, is_night)
GROUP BY ALL
