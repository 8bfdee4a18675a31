SELECT model_name, card_id,
       count(*) AS legit_rows,
       count(*) FILTER (score > 0.5) AS false_alarms,
       coalesce(sum(amt) FILTER (score > 0.5), 0) AS blocked_amt,
       min(trans_date_trans_time) FILTER (score > 0.5) AS first_alarm,
       max(trans_date_trans_time) FILTER (score > 0.5) AS last_alarm
FROM $final_decisions
WHERE is_fraud = 0 AND card_id IS NOT NULL
GROUP BY model_name, card_id
HAVING false_alarms > 0
