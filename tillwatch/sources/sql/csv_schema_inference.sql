WITH split AS $csv_fields,
named AS (
    SELECT dataset, column_name, count(DISTINCT file_name) AS n_files
    FROM (SELECT dataset, file_name, unnest(fields) AS column_name FROM split WHERE line_no = 1)
    GROUP BY ALL
),
cells AS (
    SELECT l.dataset, unnest(h.fields) AS column_name, unnest(l.fields) AS cell
    FROM split AS l JOIN split AS h ON h.file_name = l.file_name AND h.line_no = 1
    WHERE l.line_text NOT IN ('', h.line_text) AND len(l.fields) = len(h.fields)
),
counted AS (
    SELECT dataset, column_name, n_files,
           count(*) FILTER (cell = '') AS n_empty,
           count(*) FILTER (regexp_full_match(cell, '-?[0-9]{1,18}')) AS n_integer,
           count(*) FILTER (regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) - n_integer
               AS n_decimal,
           count(cell) - n_empty - n_integer - n_decimal AS n_other
    FROM named LEFT JOIN cells USING (dataset, column_name)
    GROUP BY dataset, column_name, n_files
)
SELECT *,
       CASE
           WHEN n_other > 0 OR n_integer + n_decimal = 0 THEN 'string'
           WHEN n_decimal > 0 THEN 'double'
           ELSE 'bigint'
       END AS inferred_type
FROM counted
