SELECT CASE
           WHEN ratio < 0.5 THEN 'under 0.5'
           WHEN ratio < 1 THEN '0.5 to 1'
           WHEN ratio < 2 THEN '1 to 2'
           WHEN ratio < 5 THEN '2 to 5'
           WHEN ratio < 10 THEN '5 to 10'
           WHEN ratio >= 10 THEN '10 and over'
           ELSE 'unknown'
       END AS ratio_band,
       is_night,
       count(*) AS n_rows,
       count(*) FILTER (is_fraud = 1) AS fraud_cases,
       fraud_cases / n_rows AS fraud_rate,
       fraud_cases / greatest(sum(fraud_cases) OVER (), 1) AS share_of_fraud
FROM (SELECT *, round(atm_to_cat_avg_ratio, 9) AS ratio FROM $training_payments)
WHERE is_fraud IN (0, 1)
GROUP BY ratio_band, is_night
