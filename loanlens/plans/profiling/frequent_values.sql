-- uses: raw_cells
SELECT dataset_name, column_name,
    (row_number() OVER (same_column ORDER BY count(*) DESC, cell))::INT AS value_rank,
    cell AS cell_text, count(*) AS row_count, count(*) / sum(count(*)) OVER same_column AS row_share
FROM raw_cells
WHERE dataset_name IN ('customers', 'loan_data', 'loan_with_region')
  AND stored_type = 'VARCHAR' AND cell IS NOT NULL
GROUP BY dataset_name, column_name, cell
WINDOW same_column AS (PARTITION BY dataset_name, column_name)
QUALIFY value_rank <= 10
