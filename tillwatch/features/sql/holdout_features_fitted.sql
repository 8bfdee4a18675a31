SELECT row_id,
       if(list_contains(vocabulary, category), category, NULL) AS known_category,
       train_avg AS category_avg,
       atm_to_cat_avg_ratio, age, is_night, is_weekend, category_flags
FROM $encoded_features
WHERE dataset = 'test'
