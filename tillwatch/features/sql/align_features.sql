SELECT row_id, is_fraud, features
FROM $model_inputs
WHERE model_name = 'forest_2022' AND dataset = 'test' AND means = 'own'
