SELECT row_id, block_no,
       if(category IS NULL, NULL, avg(amt) OVER (PARTITION BY block_no, category)) AS category_avg,
       amt / nullif(category_avg, 0) AS atm_to_cat_avg_ratio
FROM (SELECT *, (row_number() OVER (ORDER BY row_id) - 1) // 200000 AS block_no FROM fraud_train)
