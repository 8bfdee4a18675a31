SELECT date_trunc('hour', trans_date_trans_time) AS hour_start, category,
       count(*) AS n_messages,
       coalesce(sum(amt), 0) AS amt_total,
       count(*) FILTER (category_avg > 0 AND amt >= 5 * category_avg) AS n_spikes,
       count(*) FILTER (received_at > trans_date_trans_time + INTERVAL 1 HOUR) AS n_late
FROM (SELECT DISTINCT * FROM $typed_feed) LEFT JOIN $category_baseline_fit USING (category)
WHERE trans_date_trans_time IS NOT NULL
GROUP BY ALL
