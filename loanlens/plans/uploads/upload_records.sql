-- The records of every upload, found by scanning field by field. The header is record 0.
WITH scanned AS (
    SELECT file_id, regexp_extract_all(
        regexp_replace(csv_text, '^\x{feff}', '') || chr(10),
        '"(?:[^"]|"")*(?:$|"(?:[^",\r\n][^,\r\n]*)?[,\r\n])|(?:[^",\r\n][^,\r\n]*)?[,\r\n]'
    ) AS tokens
    FROM landing_files
),
tokens AS (
    SELECT file_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS token_no FROM scanned
),
fields AS (
    SELECT *,
        count(*) FILTER (token[-1] <> ',') OVER (
            PARTITION BY file_id ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS line_no,
        regexp_extract(token[:-2], '(?s)^(?:"((?:[^"]|"")*)")?(.*)$', ['inside', 'rest']) AS parts
    FROM tokens
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS record_no,
    list(replace(parts.inside, '""', '"') || parts.rest ORDER BY token_no) AS fields,
    bool_or(regexp_full_match(token, '"([^"]|"")*')) AS unclosed
FROM fields
GROUP BY file_id, line_no
HAVING sum(length(token)) > 1
