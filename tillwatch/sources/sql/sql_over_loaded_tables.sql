SELECT category,
       count(*) FILTER (dataset = 'train') AS train_cases,
       count(*) FILTER (dataset = 'test') AS test_cases
FROM $both_datasets
WHERE is_fraud = 1
GROUP BY category
