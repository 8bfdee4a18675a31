WITH in_force AS (
    SELECT * FROM $described_payments
    WHERE dataset = 'feed'
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY received_at DESC, msg_id DESC) = 1
)
SELECT dimension, bucket, count(*) AS cases
FROM (
    SELECT is_fraud,
           unnest(['label', 'category', 'hour', 'age_group', 'day_type']) AS dimension,
           unnest([is_fraud::VARCHAR, category, hour::VARCHAR, age_group, day_type]) AS bucket
    FROM in_force
)
WHERE dimension = 'label' OR is_fraud = 1
GROUP BY ALL
