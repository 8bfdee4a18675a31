SELECT dataset, is_fraud, total,
       ((100000 * total // n_rows + 5) // 10) / 100 AS pct,
       n_rows / total AS one_in
FROM (
    SELECT dataset, is_fraud, count(*) AS total, sum(total) OVER (PARTITION BY dataset) AS n_rows
    FROM $both_datasets
    GROUP BY dataset, is_fraud
)
