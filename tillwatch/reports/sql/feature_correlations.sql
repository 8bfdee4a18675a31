WITH variables AS (
    SELECT row_id,
           unnest(['amt', 'age', 'is_night', 'is_weekend', 'atm_to_cat_avg_ratio', 'is_fraud'])
               AS name,
           unnest([amt, age, is_night, is_weekend, atm_to_cat_avg_ratio, is_fraud]) AS number
    FROM (SELECT 1) LEFT JOIN $training_payments ON true
)
SELECT a.name AS feature_a, b.name AS feature_b,
       count(a.number + b.number) AS n_rows,
       nullif(corr(a.number, b.number), 'NaN'::DOUBLE) AS correlation
FROM variables AS a
JOIN variables AS b ON a.row_id IS NOT DISTINCT FROM b.row_id AND a.name < b.name
GROUP BY ALL
