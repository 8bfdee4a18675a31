WITH agreeing AS (
    SELECT txn_id, amt, trans_date_trans_time, category, dob FROM fraud_train
    INTERSECT
    SELECT txn_id, amt, trans_date_trans_time, category, dob FROM fraud_test
)
SELECT txn_id,
       count(*) FILTER (dataset = 'train') AS train_rows,
       count(*) FILTER (dataset = 'test') AS test_rows,
       txn_id IN (SELECT txn_id FROM agreeing) AS same_inputs,
       count(DISTINCT is_fraud) > 1 AS label_conflict
FROM $both_datasets
GROUP BY txn_id
HAVING train_rows > 0 AND test_rows > 0
