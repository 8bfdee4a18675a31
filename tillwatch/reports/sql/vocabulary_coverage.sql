WITH known AS (
    SELECT name[10:] AS category
    FROM (SELECT unnest(feature_names) AS name FROM saved_models WHERE model_name = 'forest_2022')
    WHERE starts_with(name, 'category_')
)
SELECT category,
       count(*) FILTER (dataset = 'train') AS train_rows,
       count(*) FILTER (dataset = 'test') AS test_rows,
       count(*) FILTER (dataset = 'test' AND is_fraud = 1) AS test_frauds,
       count(known.category) > 0 AS in_model,
       if(train_rows > 0, if(test_rows > 0, 'both', 'train_only'),
          if(test_rows > 0, 'test_only', 'model_only')) AS status
FROM $both_datasets FULL JOIN known USING (category)
WHERE category IS NOT NULL
GROUP BY category
