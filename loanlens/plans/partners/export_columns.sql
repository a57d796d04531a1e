-- uses: export_records
SELECT DISTINCT dataset_name, unnest(fields) AS column_name
FROM export_records
WHERE record_no = 0 AND NOT unclosed
