SELECT age_group AS calendar_group,
       if(exact_age <= 50, if(exact_age < 30, 'Under 30', '30 - 50'), 'Over 50') AS exact_group,
       count(*) AS n_rows,
       count(*) FILTER (is_fraud = 1) AS fraud_cases,
       count(*) FILTER (exact_age != age) AS n_age_differs
FROM (
    SELECT *,
           age - (strftime(trans_date_trans_time, '%m%d') < strftime(dob, '%m%d'))::INTEGER
               AS exact_age
    FROM $training_payments
    WHERE age IS NOT NULL
)
GROUP BY ALL
