-- uses: raw_cells
SELECT dataset_name, column_name,
    CASE
        WHEN stored_type = 'DOUBLE' THEN 'FLOAT'
        WHEN count(as_integer(cell)) = count(*) THEN 'INTEGER'
        WHEN count(as_number(cell)) = count(cell) THEN 'FLOAT'
        WHEN count(*) FILTER (lower(cell) IN ('true', 'false')) = count(*) THEN 'BOOLEAN'
        ELSE 'VARCHAR'
    END AS data_type,
    count(cell) < count(*) AS nullable,
    count(DISTINCT cell) = count(cell) AND count(*) - count(cell) <= 1 AS uniqueness
FROM raw_cells
GROUP BY dataset_name, column_name, stored_type
