SELECT merch_state, merch_city,
       count(*) FILTER (is_fraud = 1) AS fraud_cases,
       count(*) AS n_rows,
       fraud_cases / n_rows AS fraud_rate,
       rank() OVER (ORDER BY fraud_cases DESC) AS place
FROM fraud_train
GROUP BY merch_state, merch_city
HAVING fraud_cases > 0
