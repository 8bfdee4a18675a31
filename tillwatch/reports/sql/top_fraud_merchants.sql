SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, merchant)::INTEGER AS place,
       merchant,
       count(*) AS fraud_cases,
       count(DISTINCT card_id) AS victim_cards,
       fraud_cases / sum(fraud_cases) OVER (PARTITION BY category) AS share_of_category
FROM fraud_train
WHERE is_fraud = 1 AND category IS NOT NULL AND merchant IS NOT NULL
GROUP BY category, merchant
QUALIFY place <= 5
