SELECT bucket AS day_type, cases AS fraud_cases FROM $fraud_profile WHERE dimension = 'day_type'
