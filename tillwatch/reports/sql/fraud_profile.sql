SELECT dimension, bucket, count(*) AS cases
FROM (
    SELECT is_fraud,
           unnest(['label', 'category', 'hour', 'age_group', 'day_type']) AS dimension,
           unnest([is_fraud::VARCHAR, category, hour::VARCHAR, age_group, day_type]) AS bucket
    FROM $training_payments
)
WHERE dimension = 'label' OR is_fraud = 1
GROUP BY ALL
