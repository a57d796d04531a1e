-- uses: raw_cells
SELECT dataset_name, column_name,
    CASE
        WHEN written IS NULL THEN '(null)'
        WHEN stored_type = 'DOUBLE' THEN '(nan)'
        WHEN written = '' THEN '(empty)'
        ELSE written
    END AS marker,
    count(*) AS cell_count
FROM raw_cells
WHERE cell IS NULL
GROUP BY ALL
