-- The rows of the table "inputs" with their scores and predictions.
SELECT inputs.*,
       if(kind = 'forest', round(leaf_mean, 9), 1 / (1 + exp(-round(base_margin + leaf_sum, 9))))
           AS score,
       (score > 0.5)::INTEGER AS prediction
FROM inputs
JOIN (
    SELECT model_name, features, avg(node_value) AS leaf_mean, sum(node_value) AS leaf_sum
    FROM $tree_paths
    WHERE feature_no < 0
    GROUP BY ALL
) AS leaves
    ON leaves.model_name = inputs.model_name
    AND leaves.features IS NOT DISTINCT FROM inputs.features
