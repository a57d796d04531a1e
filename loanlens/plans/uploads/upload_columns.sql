-- uses: upload_records
SELECT *, replace(lower(regexp_replace(
    raw_name, '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g')), ' ', '_') AS normal_name
FROM (
    SELECT file_id, len(fields) AS width, generate_subscripts(fields, 1)::INT AS column_no,
        unnest(fields) AS raw_name
    FROM upload_records
    WHERE record_no = 0 AND NOT unclosed
)
