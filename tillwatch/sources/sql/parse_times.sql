SELECT msg_id, trans_date_trans_time AS txn_time, dob AS birth_date,
       CASE WHEN time_text IS NULL THEN 'missing' WHEN txn_time IS NULL THEN 'malformed' ELSE 'ok'
       END AS time_status,
       CASE WHEN dob_text IS NULL THEN 'missing' WHEN dob IS NULL THEN 'malformed' ELSE 'ok'
       END AS dob_status
FROM $typed_feed
