SELECT file_name, dataset,
       count(line_text) AS data_lines,
       count(line_text) FILTER (reason IS NULL) AS loaded_rows,
       count(reason) AS rejected_lines,
       count(*) FILTER (reason IS NULL AND is_fraud = 1) AS fraud_rows,
       coalesce(sum(amt) FILTER (reason IS NULL), 0) AS amt_total
FROM (SELECT DISTINCT file_name, dataset FROM csv_lines)
LEFT JOIN $judged_lines USING (file_name, dataset)
GROUP BY ALL
