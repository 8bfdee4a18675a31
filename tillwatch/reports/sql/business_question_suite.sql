WITH banded AS (
    SELECT *,
           CASE
               WHEN amt < 0 THEN 'under 0'
               WHEN amt < 10 THEN '0 to 10'
               WHEN amt < 50 THEN '10 to 50'
               WHEN amt < 100 THEN '50 to 100'
               WHEN amt < 250 THEN '100 to 250'
               WHEN amt < 500 THEN '250 to 500'
               WHEN amt < 1000 THEN '500 to 1000'
               WHEN amt >= 1000 THEN '1000 and over'
               ELSE 'unknown'
           END AS amount_band
    FROM $training_payments
)
SELECT question_no, question, answer,
       count(*) AS n_rows,
       count(*) FILTER (is_fraud = 1) AS fraud_cases,
       fraud_cases / n_rows AS fraud_rate,
       avg(amt) AS avg_amt,
       coalesce(sum(amt) FILTER (is_fraud = 1), 0) AS fraud_amt
FROM (
    SELECT amt, is_fraud,
           unnest([1, 2, 3, 4, 5, 6, 7, 8]) AS question_no,
           unnest([
               'How rare is fraud?',
               'Which categories are hit most?',
               'At which hours does fraud peak?',
               'Which states are hotspots?',
               'How large are fraudulent payments?',
               'Which age groups are targeted?',
               'Are weekends worse than weekdays?',
               'Which merchants are hit most?'
           ]) AS question,
           unnest([
               is_fraud::VARCHAR, category, hour::VARCHAR, merch_state,
               amount_band, age_group, day_type, merchant
           ]) AS answer
    FROM banded
)
GROUP BY question_no, question, answer
