SELECT row_id, own_avg AS category_avg, own_ratio AS atm_to_cat_avg_ratio,
       list_transform(vocabulary, lambda c: (c IS NOT DISTINCT FROM category)::INTEGER)
           AS category_flags
FROM (
    SELECT *, (SELECT list_sort(list_distinct(list(category))) FROM fraud_test) AS vocabulary
    FROM $payment_features
    WHERE dataset = 'test'
)
