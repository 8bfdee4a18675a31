WITH checked AS (
    SELECT dataset, row_id,
           amt IS NULL AS null_amt,
           trans_date_trans_time IS NULL AS null_time,
           category IS NULL AS null_category,
           dob IS NULL AS null_dob,
           coalesce(is_fraud, -1) NOT IN (0, 1) AS bad_label,
           amt < 0 AS negative_amt,
           amt = 0 AS zero_amt,
           dob > trans_date_trans_time::DATE AS born_after_payment,
           year(trans_date_trans_time) - year(dob) > 110 AS age_over_110,
           row_id > min(row_id) OVER (PARTITION BY dataset, txn_id) AS repeated_txn
    FROM (VALUES ('train'), ('test')) AS datasets (dataset) LEFT JOIN $both_datasets USING (dataset)
)
SELECT dataset, check_name,
       count(row_id) AS n_rows,
       count(row_id) FILTER (fails) AS n_failed,
       min(row_id) FILTER (fails) AS first_row_id
FROM checked UNPIVOT INCLUDE NULLS (fails FOR check_name IN (COLUMNS(* EXCLUDE (dataset, row_id))))
GROUP BY ALL
