SELECT extract_name, row_no, row_id, amt, trans_date_trans_time, category, dob, is_fraud
FROM (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY row_id) AS row_no
      FROM $both_datasets)
JOIN (
    VALUES ('training', 'train', 300000), ('evaluation', 'test', 100000), ('preview', 'train', 20)
) AS extracts (extract_name, dataset, wanted) USING (dataset)
WHERE row_no <= wanted
