-- uses: typed_cells
SELECT table_name, column_name, kind AS data_type, count(*) AS row_count,
    count(*) - count(cell) AS missing_count,
    count(DISTINCT cell) AS distinct_count,
    distinct_count = count(cell) AND missing_count <= 1 AS uniqueness,
    min(TRY_CAST(cell AS DOUBLE)) FILTER (kind IN ('INTEGER', 'FLOAT')) AS min_value,
    max(TRY_CAST(cell AS DOUBLE)) FILTER (kind IN ('INTEGER', 'FLOAT')) AS max_value
FROM typed_cells
WHERE table_name <> 'orders'
GROUP BY table_name, column_name, kind
