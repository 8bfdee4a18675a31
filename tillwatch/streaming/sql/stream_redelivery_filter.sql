SELECT DISTINCT msg_id, received_at, txn_id, card_id, amt, trans_date_trans_time, category, dob,
       is_fraud
FROM $typed_feed
WHERE (time_text IS NULL) = (trans_date_trans_time IS NULL) AND (dob_text IS NULL) = (dob IS NULL)
