SELECT bucket AS age_group, cases AS fraud_cases FROM $fraud_profile WHERE dimension = 'age_group'
