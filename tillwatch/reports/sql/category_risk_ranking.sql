SELECT category,
       count(*) AS n_rows,
       count(*) FILTER (is_fraud = 1) AS fraud_cases,
       fraud_cases / n_rows AS fraud_rate,
       fraud_rate / nullif(sum(fraud_cases) OVER () / sum(n_rows) OVER (), 0) AS lift,
       coalesce(sum(amt) FILTER (is_fraud = 1), 0) AS fraud_amt,
       avg(amt) FILTER (is_fraud = 1) AS avg_fraud_amt,
       avg(amt) FILTER (is_fraud = 0) AS avg_legit_amt,
       rank() OVER (ORDER BY fraud_rate DESC) AS place
FROM fraud_train
WHERE is_fraud IN (0, 1)
GROUP BY category
