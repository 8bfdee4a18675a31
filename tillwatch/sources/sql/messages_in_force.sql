-- The latest message about each transaction.
SELECT * FROM $typed_feed
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY received_at DESC, msg_id DESC) = 1
