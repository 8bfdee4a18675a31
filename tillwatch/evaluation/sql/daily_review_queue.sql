SELECT model_name,
       trans_date_trans_time::DATE AS txn_date,
       row_number() OVER (
           PARTITION BY model_name, txn_date ORDER BY score DESC, amt DESC NULLS LAST, row_id
       )::INTEGER AS place,
       row_id, score, card_id, amt
FROM $final_decisions
WHERE trans_date_trans_time IS NOT NULL
QUALIFY place <= 10
