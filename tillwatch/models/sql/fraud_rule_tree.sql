WITH RECURSIVE usable AS (
    SELECT row_id, is_fraud, [amt, age, is_night, is_weekend] AS features
    FROM $training_payments
    WHERE is_fraud IN (0, 1) AND amt IS NOT NULL AND age IS NOT NULL
),
members AS (
    SELECT *, 1 AS node_no, NULL::INTEGER AS came_by, NULL::DOUBLE AS came_at FROM usable
    UNION ALL
    SELECT row_id, is_fraud, features,
           2 * node_no + (features[feature_no] > threshold)::INTEGER, feature_no, threshold
    FROM members
    JOIN (
        SELECT node_no, feature_no, threshold
        FROM (
            SELECT node_no, feature_no, threshold,
                   sum(count(*)) OVER up_to AS left_rows,
                   sum(sum(is_fraud)) OVER up_to AS left_frauds,
                   sum(count(*)) OVER whole - left_rows AS right_rows,
                   sum(sum(is_fraud)) OVER whole - left_frauds AS right_frauds,
                   left_frauds * right_rows - right_frauds * left_rows AS contrast
            FROM (
                SELECT node_no, is_fraud,
                       unnest([1, 2, 3, 4]) AS feature_no, unnest(features) AS threshold
                FROM members
                WHERE node_no < 8
            )
            GROUP BY node_no, feature_no, threshold
            WINDOW whole AS (PARTITION BY node_no, feature_no),
                   up_to AS (PARTITION BY node_no, feature_no ORDER BY threshold)
        )
        WHERE left_rows >= 20 AND right_rows >= 20 AND contrast != 0
        QUALIFY 1 = row_number() OVER (
            PARTITION BY node_no
            ORDER BY contrast * contrast / (left_rows * right_rows) DESC, feature_no, threshold
        )
    ) USING (node_no)
)
SELECT node_no,
       count(row_id) AS n_rows,
       count(*) FILTER (is_fraud = 1) AS fraud_cases,
       ['amt', 'age', 'is_night', 'is_weekend'][any_value(tests.came_by)] AS feature,
       any_value(tests.came_at) AS threshold
FROM members
FULL JOIN (SELECT 1 AS node_no) AS root USING (node_no)
LEFT JOIN (SELECT DISTINCT node_no // 2 AS node_no, came_by, came_at FROM members) AS tests
    USING (node_no)
GROUP BY node_no
