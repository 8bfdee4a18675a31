SELECT txn_id, card_id, amt, trans_date_trans_time, category, dob, is_fraud, msg_id,
       if(txn_id IN (SELECT txn_id FROM fraud_test), 'updated', 'inserted') AS origin
FROM $messages_in_force
UNION ALL
SELECT txn_id, card_id, amt, trans_date_trans_time, category, dob, is_fraud, NULL, 'kept'
FROM $latest_exports
WHERE txn_id NOT IN (SELECT txn_id FROM txn_feed)
