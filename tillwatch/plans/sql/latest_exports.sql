-- The last exported row of each holdout transaction.
SELECT * FROM fraud_test QUALIFY row_id = max(row_id) OVER (PARTITION BY txn_id)
