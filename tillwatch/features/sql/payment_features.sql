-- Described payments with their ratios to the training means and to their own dataset's means.
SELECT *,
       if(category IS NULL, NULL, avg(amt) FILTER (dataset = 'train') OVER (PARTITION BY category))
           AS train_avg,
       if(category IS NULL, NULL, avg(amt) OVER (PARTITION BY dataset, category)) AS own_avg,
       amt / nullif(train_avg, 0) AS atm_to_cat_avg_ratio,
       amt / nullif(own_avg, 0) AS own_ratio
FROM $described_payments
