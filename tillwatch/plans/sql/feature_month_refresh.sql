WITH months AS (
    SELECT date_trunc('month', trans_date_trans_time)::DATE AS month_start,
           count(*) AS n_rows,
           count(*) FILTER (is_fraud = 1) AS fraud_rows,
           count(*) FILTER (hour(trans_date_trans_time) NOT BETWEEN 4 AND 22) AS night_rows,
           avg(year(trans_date_trans_time) - year(dob)) AS mean_age,
           avg(amt / nullif(category_avg, 0)) AS mean_ratio,
           bool_or(origin != 'kept') AS has_message
    FROM $transaction_upsert LEFT JOIN $category_baseline_fit USING (category)
    GROUP BY ALL
)
SELECT * EXCLUDE (has_message),
       has_message OR EXISTS (
           SELECT * FROM $latest_exports
           WHERE txn_id IN (SELECT txn_id FROM txn_feed)
               AND date_trunc('month', trans_date_trans_time)::DATE IS NOT DISTINCT FROM month_start
       ) AS rewritten
FROM months
