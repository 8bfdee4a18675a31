SELECT dataset, file_name, txn_id, amt, trans_date_trans_time, category, dob, is_fraud
FROM $judged_lines
WHERE reason IS NULL
