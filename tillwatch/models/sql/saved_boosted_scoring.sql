WITH inputs AS (
    SELECT * FROM $model_inputs
    WHERE model_name = 'boosted_2022' AND dataset = 'test' AND means = 'fitted'
)
SELECT row_id, score, prediction FROM $tree_scores
