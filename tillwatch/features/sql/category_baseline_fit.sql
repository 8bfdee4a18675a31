SELECT category,
       (row_number() OVER (ORDER BY category) - 1)::INTEGER AS vocabulary_no,
       count(*) AS n_rows,
       count(amt) AS n_amounts,
       avg(amt) AS category_avg,
       if(vocabulary_no = 0, NULL, 'category_' || category) AS feature_name
FROM fraud_train
WHERE category IS NOT NULL
GROUP BY category
