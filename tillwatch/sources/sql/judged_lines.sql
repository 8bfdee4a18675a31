-- Each data line with its values, and the reason if it is refused.
WITH split AS $csv_fields,
bound AS (
    SELECT l.dataset, l.file_name, l.line_no, l.line_text,
           list_has_all(h.fields, ['amt', 'trans_date_trans_time', 'category', 'dob'])
               AS has_predictors,
           list_contains(h.fields, 'is_fraud') AS has_label,
           len(l.fields) = len(h.fields) AS has_width,
           nullif(l.fields[list_position(h.fields, 'txn_id')], '') AS txn_id,
           nullif(l.fields[list_position(h.fields, 'merchant')], '') AS merchant,
           nullif(l.fields[list_position(h.fields, 'category')], '') AS category,
           nullif(l.fields[list_position(h.fields, 'trans_date_trans_time')], '') AS time_text,
           nullif(l.fields[list_position(h.fields, 'dob')], '') AS dob_text,
           nullif(l.fields[list_position(h.fields, 'amt')], '') AS amt_text,
           nullif(l.fields[list_position(h.fields, 'is_fraud')], '') AS label_text
    FROM split AS l JOIN split AS h ON h.file_name = l.file_name AND h.line_no = 1
    WHERE l.line_no > 1 AND l.line_text != ''
),
typed AS (
    SELECT *,
           try_strptime(time_text, '%Y-%m-%d %H:%M:%S') AS trans_date_trans_time,
           try_strptime(dob_text, '%Y-%m-%d')::DATE AS dob,
           try_cast(amt_text AS DOUBLE) AS amt,
           try_cast(label_text AS INTEGER) AS is_fraud
    FROM bound
)
SELECT *,
       CASE
           WHEN NOT has_width THEN 'field_count'
           WHEN time_text IS DISTINCT FROM strftime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S')
               OR length(time_text) != 19 OR time_text < '0001' THEN 'time'
           WHEN dob_text IS DISTINCT FROM strftime(dob, '%Y-%m-%d')
               OR length(dob_text) != 10 OR dob_text < '0001' THEN 'dob'
           WHEN NOT regexp_full_match(amt_text, '-?[0-9]+(\.[0-9]+)?') THEN 'amt'
           WHEN label_text NOT IN ('0', '1') THEN 'label'
       END AS line_fault,
       if(has_predictors AND has_label, line_fault, 'header') AS reason
FROM typed
