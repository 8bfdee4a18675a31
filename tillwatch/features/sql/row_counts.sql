-- With two labels, sharing by largest remainder takes the fraud quota to the nearest whole number,
-- and an exact half downwards.
WITH counted AS (
    SELECT dataset, coalesce(is_fraud IN (0, 1), false) AS is_labelled,
           count(*) AS n_rows, count(*) FILTER (is_fraud = 1) AS fraud_cases
    FROM $both_datasets
    GROUP BY ALL
),
split AS (
    SELECT *,
           (n_rows + 4) // 5 AS held,
           (2 * held * fraud_cases + n_rows - 1) // (2 * n_rows) AS quota
    FROM counted
    WHERE dataset = 'train' AND is_labelled
)
SELECT dataset, if(is_labelled, 'holdout', 'unlabelled') AS used_for, n_rows, fraud_cases
FROM counted
WHERE dataset = 'test' OR NOT is_labelled
UNION ALL
SELECT dataset, 'validation', held, quota FROM split
UNION ALL
SELECT dataset, 'train', n_rows - held, fraud_cases - quota FROM split WHERE held < n_rows
