SELECT *,
       sum(n_rows) OVER week::BIGINT AS rows_7d,
       sum(fraud_cases) OVER week::BIGINT AS fraud_cases_7d,
       fraud_cases_7d / rows_7d AS fraud_rate_7d
FROM (
    SELECT category, trans_date_trans_time::DATE AS txn_date,
           count(*) AS n_rows, count(*) FILTER (is_fraud = 1) AS fraud_cases
    FROM fraud_train
    WHERE is_fraud IN (0, 1) AND trans_date_trans_time IS NOT NULL
    GROUP BY ALL
)
WINDOW week AS (PARTITION BY category ORDER BY txn_date RANGE INTERVAL 6 DAYS PRECEDING)
