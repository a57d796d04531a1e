-- uses: upload_columns, upload_cells
SELECT file_id, column_no, raw_name AS column_name,
    CASE
        WHEN count(record_no) = 0 THEN 'VARCHAR'
        WHEN count(as_integer(cell)) = count(*) THEN 'INTEGER'
        WHEN count(as_number(cell)) = count(cell) THEN 'FLOAT'
        WHEN count(*) FILTER (lower(cell) IN ('true', 'false')) = count(*) THEN 'BOOLEAN'
        ELSE 'VARCHAR'
    END AS data_type,
    count(cell) < count(record_no) AS nullable,
    count(DISTINCT cell) = count(cell) AND count(record_no) - count(cell) <= 1 AS uniqueness
FROM upload_columns LEFT JOIN upload_cells USING (file_id, column_no)
GROUP BY file_id, column_no, raw_name
