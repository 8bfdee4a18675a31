WITH windows AS (
    SELECT row_id, amt, count(counted) OVER recent AS n_prior, avg(counted) OVER recent AS mean
    FROM (
        SELECT *, if(card_id IS NULL OR trans_date_trans_time IS NULL, NULL, amt) AS counted
        FROM fraud_train
    )
    WINDOW recent AS (
        PARTITION BY card_id ORDER BY trans_date_trans_time
        RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND CURRENT ROW EXCLUDE GROUP
    )
)
SELECT row_id, n_prior,
       if(abs(mean) < 0.000001, 0, mean) AS card_avg,
       amt / nullif(card_avg, 0) AS card_ratio
FROM windows
