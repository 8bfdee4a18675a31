WITH inputs AS (
    SELECT * FROM $model_inputs
    WHERE model_name = 'forest_2022' AND dataset = 'feed' AND means = 'fitted'
)
SELECT msg_id, txn_id, score, prediction FROM $tree_scores
