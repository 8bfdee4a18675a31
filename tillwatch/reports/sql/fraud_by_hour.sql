SELECT bucket::INTEGER AS hour, cases AS fraud_cases FROM $fraud_profile WHERE dimension = 'hour'
