-- The feed with typed times. Text is valid if printing the parsed value gives it back.
WITH tried AS (
    SELECT * RENAME (trans_date_trans_time AS time_text, dob AS dob_text),
           try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S') AS some_time,
           try_strptime(dob, '%Y-%m-%d')::DATE AS some_date
    FROM txn_feed
)
SELECT * EXCLUDE (some_time, some_date),
       CASE WHEN strftime(some_time, '%Y-%m-%d %H:%M:%S') = time_text AND year(some_time) > 0
            THEN some_time END AS trans_date_trans_time,
       CASE WHEN strftime(some_date, '%Y-%m-%d') = dob_text AND year(some_date) > 0
            THEN some_date END AS dob
FROM tried
