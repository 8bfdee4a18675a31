SELECT model_name, threshold_pct,
       count(*) FILTER (is_alert) AS alerts,
       coalesce(sum(amt) FILTER (is_fraud = 1 AND is_alert), 0) AS caught_amt,
       coalesce(sum(amt) FILTER (is_fraud = 1 AND NOT is_alert), 0) AS missed_amt,
       coalesce(sum(amt) FILTER (is_fraud = 0 AND is_alert), 0) AS blocked_legit_amt,
       coalesce(caught_amt / nullif(caught_amt + missed_amt, 0), 0) AS caught_share
FROM (
    SELECT *, score > threshold_pct / 100 AS is_alert
    FROM (SELECT *, unnest([10, 25, 50, 75, 90]) AS threshold_pct FROM $final_decisions)
)
WHERE is_fraud IN (0, 1) AND amt > 0
GROUP BY model_name, threshold_pct
