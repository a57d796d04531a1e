-- uses: upload_records, upload_columns
SELECT file_id, record_no, column_no, normal_name, present(field) AS cell
FROM (
    SELECT *, fields[column_no] AS field
    FROM upload_records JOIN upload_columns USING (file_id)
    WHERE record_no > 0 AND NOT unclosed AND len(fields) <= width
)
