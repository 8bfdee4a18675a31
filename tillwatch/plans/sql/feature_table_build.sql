SELECT row_id, amt, is_fraud, age, is_night, is_weekend, atm_to_cat_avg_ratio, category_flags
FROM $encoded_features
WHERE dataset = 'train'
