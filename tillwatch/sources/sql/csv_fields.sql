-- Each CSV line with its unquoted fields. A byte-order mark is no part of a header.
SELECT *,
       list_transform(
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
       ) AS fields
FROM (
    SELECT * REPLACE (if(line_no = 1 AND line_text ^@ chr(65279), substr(line_text, 2), line_text)
                          AS line_text)
    FROM csv_lines
)
