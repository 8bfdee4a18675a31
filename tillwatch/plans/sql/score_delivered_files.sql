WITH lines AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS row_no,
           if(has_predictors, coalesce(nullif(line_fault, 'label'), 'scored'), 'header') AS status
    FROM $judged_lines
),
payments AS (
    SELECT *, (SELECT arg_max(model_name, in_service_from) FROM $served_releases) AS model_name
    FROM lines
    WHERE status = 'scored'
)
SELECT file_name, row_no, status, txn_id, model_name, score, prediction FROM $packaged_scores
UNION ALL BY NAME
SELECT file_name, row_no, status FROM lines WHERE status != 'scored'
