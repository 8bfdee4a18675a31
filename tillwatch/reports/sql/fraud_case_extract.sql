SELECT row_id, card_id, category, amt, hour AS hour_of_day, age, age_group, day_type
FROM $training_payments
WHERE is_fraud = 1
