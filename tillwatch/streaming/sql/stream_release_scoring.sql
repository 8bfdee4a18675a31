WITH payments AS (
    SELECT * FROM $typed_feed AS feed
    ASOF LEFT JOIN $served_releases AS served ON received_at >= in_service_from
)
SELECT msg_id, txn_id, release_id, model_name, score, prediction FROM $packaged_scores
UNION ALL BY NAME
SELECT msg_id, txn_id FROM payments WHERE release_id IS NULL
