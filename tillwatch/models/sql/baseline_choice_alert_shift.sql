WITH inputs AS (
    SELECT * FROM $model_inputs
    WHERE model_name = 'forest_2022' AND dataset = 'test' AND means IN ('fitted', 'own')
),
both_ways AS (
    SELECT row_id, category, is_fraud,
           max(score) FILTER (means = 'fitted') AS fitted,
           max(score) FILTER (means = 'own') AS own
    FROM $tree_scores
    GROUP BY ALL
)
SELECT category,
       count(*) AS n_rows,
       count(*) FILTER (fitted > 0.5) AS alerts_fitted,
       count(*) FILTER (own > 0.5) AS alerts_batch,
       count(*) FILTER ((fitted > 0.5) != (own > 0.5)) AS n_flipped,
       count(*) FILTER ((fitted > 0.5) != (own > 0.5) AND is_fraud = 1) AS frauds_flipped,
       avg(abs(fitted - own)) AS mean_score_gap
FROM both_ways
GROUP BY category
