-- The rows of the table "payments", scored by the model that each names with that model's means.
WITH inputs AS (
    SELECT payments.*, kind, base_margin,
           list_transform(feature_names, lambda name: CASE name
               WHEN 'amt' THEN amt
               WHEN 'age' THEN year(trans_date_trans_time) - year(dob)
               WHEN 'is_night' THEN if(hour(trans_date_trans_time) NOT BETWEEN 4 AND 22, 1, 0)
               WHEN 'is_weekend' THEN if(isodow(trans_date_trans_time) >= 6, 1, 0)
               WHEN 'atm_to_cat_avg_ratio' THEN amt / nullif(category_avg, 0)
               WHEN 'category_' || category THEN 1
               ELSE 0
           END) AS features
    FROM payments
    JOIN saved_models USING (model_name)
    LEFT JOIN model_category_means USING (model_name, category)
)
SELECT * FROM $tree_scores
