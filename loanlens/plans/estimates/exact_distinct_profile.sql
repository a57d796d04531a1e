-- uses: raw_cells
SELECT dataset_name, column_name, count(cell) AS value_count, count(DISTINCT cell) AS distinct_count
FROM raw_cells
WHERE dataset_name IN ('customers', 'loan_data', 'loan_with_region')
GROUP BY ALL
