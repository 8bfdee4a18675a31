-- Payment features with a flag for each training category but the first.
SELECT *,
       list_transform(vocabulary[2:], lambda c: (c IS NOT DISTINCT FROM category)::INTEGER)
           AS category_flags
FROM (SELECT *, $training_vocabulary AS vocabulary FROM $payment_features)
