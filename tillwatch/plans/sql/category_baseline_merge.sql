SELECT category,
       count(*) FILTER (dataset = 'train') AS n_before,
       avg(amt) FILTER (dataset = 'train') AS avg_before,
       count(*) AS n_after,
       avg(amt) AS avg_after
FROM $both_datasets
WHERE category IS NOT NULL AND amt IS NOT NULL
GROUP BY category
