WITH paused AS (
    SELECT row_id, card_id, amt, trans_date_trans_time AS paid_at,
           lag(paid_at) OVER (PARTITION BY card_id ORDER BY paid_at) AS previous
    FROM fraud_test
    WHERE is_fraud = 1 AND card_id IS NOT NULL AND paid_at IS NOT NULL
),
frauds AS (
    SELECT *, max(if(paid_at <= previous + INTERVAL 48 HOURS, NULL, paid_at))
                  OVER (PARTITION BY card_id ORDER BY paid_at) AS attack_start
    FROM paused
),
noticed AS (
    SELECT model_name, frauds.card_id, attack_start, count(*) AS n_scored,
           min(paid_at) FILTER (score > 0.5) AS first_alert
    FROM frauds JOIN $final_decisions AS decisions USING (row_id)
    GROUP BY ALL
)
SELECT model_name, card_id, attack_start, count(*) AS n_frauds, n_scored, first_alert,
       count(*) FILTER (first_alert IS NULL OR paid_at < first_alert) AS frauds_before,
       coalesce(sum(amt) FILTER (amt > 0 AND (first_alert IS NULL OR paid_at < first_alert)), 0)
           AS lost_amt
FROM noticed JOIN frauds USING (card_id, attack_start)
GROUP BY ALL
