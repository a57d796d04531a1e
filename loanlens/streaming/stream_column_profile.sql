-- uses: all_cells
SELECT column_name, count(*) AS row_count, count(*) - count(cell) AS missing_count,
    min(TRY_CAST(cell AS DOUBLE)) FILTER (stored_type <> 'VARCHAR') AS min_value,
    max(TRY_CAST(cell AS DOUBLE)) FILTER (stored_type <> 'VARCHAR') AS max_value,
    max(length(cell)) FILTER (stored_type = 'VARCHAR') AS max_length
FROM all_cells
WHERE dataset_name = 'loan_arrivals'
  AND column_name NOT IN ('arrival_id', 'delivery_id', 'arrived_at', 'as_of')
GROUP BY column_name
