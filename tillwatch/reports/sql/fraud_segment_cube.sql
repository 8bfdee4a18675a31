SELECT grouping(category, age_group, day_type, is_night)::INTEGER AS summed_over,
       category, age_group, day_type, is_night,
       count(*) AS n_rows,
       count(*) FILTER (is_fraud = 1) AS fraud_cases,
       count(DISTINCT card_id) FILTER (is_fraud = 1) AS victim_cards,
       fraud_cases / n_rows AS fraud_rate
FROM $training_payments
WHERE is_fraud IN (0, 1)
GROUP BY CUBE (category, age_group, day_type, is_night)
HAVING n_rows > 0
