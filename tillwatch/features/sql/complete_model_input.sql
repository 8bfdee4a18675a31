WITH payments AS (SELECT * FROM $payment_features WHERE dataset != 'feed')
SELECT dataset, row_id, is_fraud AS label,
       coalesce(p.amt, (SELECT avg(amt) FROM fraud_train)) AS amt,
       coalesce(p.age, (SELECT avg(age) FROM payments WHERE dataset = 'train')) AS age,
       is_night, is_weekend,
       coalesce(p.atm_to_cat_avg_ratio, 1) AS atm_to_cat_avg_ratio,
       3 - list_count([p.amt, p.age, p.atm_to_cat_avg_ratio])::INTEGER AS n_filled
FROM payments AS p
