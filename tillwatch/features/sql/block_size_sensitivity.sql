WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS place
    FROM $payment_features
    WHERE dataset = 'train'
),
sizes AS (SELECT unnest([1000, 50000, 100000, 200000]) AS block_size),
gaps AS (
    SELECT block_size,
           place // block_size AS block_no,
           amt / nullif(avg(amt) OVER (PARTITION BY block_size, block_no, category), 0) AS ratio,
           round(abs(ratio - own_ratio), 6) AS gap
    FROM sizes LEFT JOIN numbered ON true
)
SELECT block_size,
       count(DISTINCT block_no) AS n_blocks,
       count(gap) AS n_compared,
       avg(gap) AS mean_gap,
       max(gap) AS max_gap,
       count(*) FILTER (gap > 0.1) AS n_moved
FROM gaps
GROUP BY block_size
