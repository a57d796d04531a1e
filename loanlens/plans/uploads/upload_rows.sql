-- Each well-formed record as a map from normalised header to cell; the leftmost column wins.
-- uses: upload_cells
SELECT file_id, map(list(normal_name), list(cell)) AS cells
FROM (
    FROM upload_cells
    QUALIFY column_no = min(column_no) OVER (PARTITION BY file_id, normal_name)
)
GROUP BY file_id, record_no
