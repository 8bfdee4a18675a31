SELECT date_trunc('month', trans_date_trans_time)::DATE AS month_start,
       count(*) AS n_rows,
       count(DISTINCT txn_id) AS n_transactions,
       count(*) FILTER (is_fraud = 1) AS fraud_rows,
       sum(amt) AS amt_total
FROM $both_datasets
GROUP BY ALL
