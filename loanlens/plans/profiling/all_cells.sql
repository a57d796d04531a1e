-- One row per cell of the six datasets and the arrivals, with the value as text.
WITH wide AS (
    SELECT 'customers' AS dataset_name, row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR
    FROM customers
    UNION ALL BY NAME
    SELECT 'loan_data' AS dataset_name, row_number() OVER (ORDER BY loan_data) AS row_no,
        COLUMNS(*)::VARCHAR
    FROM loan_data
    UNION ALL BY NAME
    SELECT 'loan_with_region' AS dataset_name, row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR
    FROM loan_with_region
    UNION ALL BY NAME
    SELECT 'state_with_region' AS dataset_name, row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR
    FROM state_with_region
    UNION ALL BY NAME
    SELECT 'loan_purposes' AS dataset_name, row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR
    FROM loan_purposes
    UNION ALL BY NAME
    SELECT 'loan_count_yearwise' AS dataset_name, row_number() OVER () AS row_no,
        COLUMNS(*)::VARCHAR
    FROM loan_count_yearwise
    UNION ALL BY NAME
    SELECT 'loan_arrivals' AS dataset_name, arrival_id AS row_no, COLUMNS(*)::VARCHAR
    FROM loan_arrivals
)
SELECT dataset_name, c.column_name, s.data_type AS stored_type, row_no, written,
    if(stored_type = 'DOUBLE' AND written = '-0.0', '0.0', present(written)) AS cell
FROM wide UNPIVOT INCLUDE NULLS (
    written FOR column_name IN (COLUMNS(* EXCLUDE (dataset_name, row_no)))
) AS c
JOIN information_schema.columns s ON s.table_name = dataset_name AND s.column_name = c.column_name
