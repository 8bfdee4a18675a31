WITH at_night AS (
    SELECT DISTINCT msg_id, card_id, txn_id, amt, trans_date_trans_time AS paid_at
    FROM $typed_feed
    WHERE card_id IS NOT NULL AND hour(trans_date_trans_time) NOT BETWEEN 4 AND 22
),
opened AS (
    SELECT *, coalesce(paid_at >= lag(paid_at) OVER by_time + INTERVAL 60 MINUTES, true) AS opens
    FROM at_night
    WINDOW by_time AS (PARTITION BY card_id ORDER BY paid_at)
)
SELECT card_id, burst_start,
       max(paid_at) AS burst_end,
       count(*) AS n_messages,
       count(DISTINCT txn_id) AS n_transactions,
       max(amt) AS max_amt
FROM (
    SELECT *,
           max(paid_at) FILTER (opens) OVER (PARTITION BY card_id ORDER BY paid_at) AS burst_start
    FROM opened
)
GROUP BY card_id, burst_start
HAVING n_transactions >= 2
