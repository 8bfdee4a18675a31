-- For each saved model, the input list of every holdout row and feed message. Holdout rows come
-- with the training means, with their own means, and with ten set pairs of age and night.
WITH payments AS (SELECT * FROM $payment_features WHERE dataset != 'train'),
variants AS (
    SELECT *, 'fitted' AS means FROM payments
    UNION ALL BY NAME
    SELECT * REPLACE (own_ratio AS atm_to_cat_avg_ratio), 'own' AS means
    FROM payments
    UNION ALL BY NAME
    SELECT * EXCLUDE (age, is_night), 'varied' AS means,
           unnest([20, 20, 35, 35, 50, 50, 65, 65, 80, 80]) AS age,
           unnest([0, 1, 0, 1, 0, 1, 0, 1, 0, 1]) AS is_night
    FROM payments
)
SELECT model_name, kind, base_margin, feature_names,
       dataset, means, row_id, msg_id, txn_id, category, age, is_night, is_fraud,
       list_transform(feature_names, lambda name: CASE name
           WHEN 'amt' THEN amt
           WHEN 'age' THEN age
           WHEN 'is_night' THEN is_night
           WHEN 'is_weekend' THEN is_weekend
           WHEN 'atm_to_cat_avg_ratio' THEN atm_to_cat_avg_ratio
           WHEN 'category_' || category THEN 1
           ELSE 0
       END) AS features
FROM variants, saved_models
