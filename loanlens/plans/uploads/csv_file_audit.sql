-- uses: upload_records
WITH judged AS (
    SELECT r.file_id, r.fields, h.fields AS header, r.record_no > 0 AS is_data,
        r.unclosed OR len(r.fields) > len(h.fields) AS malformed
    FROM upload_records r
    JOIN upload_records h ON r.file_id = h.file_id AND h.record_no = 0 AND NOT h.unclosed
),
files AS (
    SELECT file_id,
        row_number() OVER (PARTITION BY file_path ORDER BY arrived_at DESC, file_id DESC) = 1
            AS is_current
    FROM landing_files
)
SELECT file_id, coalesce(max(len(header)), 0)::INT AS header_fields,
    count(*) FILTER (is_data AND NOT malformed) AS record_count,
    count(*) FILTER (is_data AND NOT malformed AND len(fields) < len(header)) AS short_count,
    count(*) FILTER (is_data AND NOT malformed AND fields = header) AS header_repeats,
    count(*) FILTER (malformed) AS malformed_count,
    is_current
FROM files LEFT JOIN judged USING (file_id)
GROUP BY file_id, is_current
