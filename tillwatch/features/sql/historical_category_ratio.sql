SELECT row_id,
       count(counted) OVER earlier AS n_prior,
       avg(counted) OVER earlier AS prior_avg,
       amt / nullif(prior_avg, 0) AS historical_ratio
FROM (
    SELECT *, if(category IS NULL OR trans_date_trans_time IS NULL, NULL, amt) AS counted
    FROM fraud_train
)
WINDOW earlier AS (
    PARTITION BY category ORDER BY trans_date_trans_time NULLS FIRST
    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
)
