-- uses: export_records
SELECT file_id, record_no,
    CASE
        WHEN unclosed THEN 'unclosed'
        WHEN len(fields) > len(header) THEN 'overlong'
        WHEN len(fields) < len(header) THEN 'short'
        ELSE 'ok'
    END AS status,
    if(unclosed, NULL, len(fields))::INT AS field_count,
    if(unclosed, NULL, array_to_string(['"' || replace(v, '"', '""') || '"' FOR v IN fields], ','))
        AS field_values
FROM export_records
WHERE record_no > 0
