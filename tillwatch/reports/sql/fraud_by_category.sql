SELECT bucket AS category, cases AS fraud_cases FROM $fraud_profile WHERE dimension = 'category'
