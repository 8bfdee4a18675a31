SELECT model_name,
       len(list_filter(range(1, 10), lambda k: score >= k / 10))::INTEGER AS score_bin,
       count(*) AS n_cases,
       count(*) FILTER (is_fraud = 1) AS fraud_cases,
       avg(score) AS mean_score,
       fraud_cases / n_cases AS fraud_rate,
       avg(pow(score - is_fraud, 2)) AS brier
FROM $logged_cases
GROUP BY model_name, score_bin
