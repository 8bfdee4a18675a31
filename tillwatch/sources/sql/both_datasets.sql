-- The training and holdout transactions together.
SELECT 'train' AS dataset, * FROM fraud_train
UNION ALL
SELECT 'test' AS dataset, * FROM fraud_test
