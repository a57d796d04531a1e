-- One row per usable record and column of its dataset, with null for a missing cell.
-- uses: export_records, export_columns
SELECT dataset_name, column_name, record_no, present(written) AS cell
FROM (
    SELECT *, fields[list_position(header, column_name)] AS written
    FROM export_records JOIN export_columns USING (dataset_name)
    WHERE record_no > 0 AND NOT unclosed AND len(fields) <= len(header)
)
