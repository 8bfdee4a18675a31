-- The rows of both datasets and of the feed, with all that follows from their own times.
WITH payments AS (
    SELECT * FROM $both_datasets
    UNION ALL BY NAME
    SELECT 'feed' AS dataset, row_number() OVER (ORDER BY msg_id) AS row_id, * FROM $typed_feed
)
SELECT *,
       hour(trans_date_trans_time)::INTEGER AS hour,
       (year(trans_date_trans_time) - year(dob))::INTEGER AS age,
       CASE WHEN hour NOT BETWEEN 4 AND 22 THEN 1 ELSE 0 END AS is_night,
       CASE WHEN isodow(trans_date_trans_time) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       if(age <= 50, if(age < 30, 'Under 30', '30 - 50'), 'Over 50') AS age_group,
       if(is_weekend = 1, 'Weekend', 'Weekday') AS day_type
FROM payments
