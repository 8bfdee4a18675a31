WITH RECURSIVE cells AS (
    SELECT floor(8 * merch_lat)::BIGINT AS cell_y, floor(8 * merch_long)::BIGINT AS cell_x,
           count(*) AS n_rows, count(*) FILTER (is_fraud = 1) AS fraud_cases
    FROM fraud_train
    WHERE is_fraud IN (0, 1) AND merch_lat IS NOT NULL AND merch_long IS NOT NULL
    GROUP BY ALL
),
hot AS (
    SELECT * FROM cells
    QUALIFY fraud_cases > 0
        AND 2 * fraud_cases * sum(n_rows) OVER () >= 3 * n_rows * sum(fraud_cases) OVER ()
),
reached (cell_y, cell_x, y, x) AS (
    SELECT cell_y, cell_x, cell_y, cell_x FROM hot
    UNION
    SELECT r.cell_y, r.cell_x, h.cell_y, h.cell_x
    FROM reached AS r JOIN hot AS h ON abs(h.cell_y - r.y) <= 1 AND abs(h.cell_x - r.x) <= 1
)
SELECT hot.*, region[1] AS region_y, region[2] AS region_x,
       count(*) OVER (PARTITION BY region) AS region_cells,
       sum(fraud_cases) OVER (PARTITION BY region)::BIGINT AS region_frauds
FROM hot
JOIN (SELECT cell_y, cell_x, min([y, x]) AS region FROM reached GROUP BY ALL) USING (cell_y, cell_x)
