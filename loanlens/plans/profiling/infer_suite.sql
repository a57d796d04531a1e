-- uses: raw_cells, column_metadata
WITH numbers AS (
    SELECT dataset_name, column_name, coalesce(as_number(cell), (lower(cell) = 'true')::INT) AS n
    FROM raw_cells JOIN column_metadata USING (dataset_name, column_name)
    WHERE data_type <> 'VARCHAR' AND cell IS NOT NULL
)
SELECT dataset_name, column_name, 'expect_column_values_to_not_be_null' AS rule
FROM column_metadata WHERE NOT nullable
UNION ALL BY NAME
SELECT dataset_name, column_name, 'expect_column_values_to_be_unique' AS rule
FROM column_metadata WHERE uniqueness
UNION ALL BY NAME
SELECT dataset_name, column_name, 'expect_column_values_to_be_between' AS rule,
    min(n) AS min_value, max(n) AS max_value
FROM numbers GROUP BY ALL
UNION ALL BY NAME
SELECT dataset_name, column_name, 'expect_column_values_to_match_regex' AS rule,
    '^[A-Za-z0-9_\s]*$' AS regex
FROM column_metadata WHERE data_type = 'VARCHAR'
