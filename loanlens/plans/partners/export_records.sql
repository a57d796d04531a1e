-- The records of every export, found field by field in its whole text. The header is record 0.
WITH texts AS (
    SELECT file_id, dataset_name, string_agg(block_text, '' ORDER BY block_no) AS csv_text
    FROM export_files JOIN export_blocks USING (file_id)
    GROUP BY ALL
),
scanned AS (
    SELECT file_id, dataset_name, regexp_extract_all(
        regexp_replace(csv_text, '^\x{feff}', '') || chr(10),
        '"(?:[^"]|"")*(?:$|"(?:[^",\r\n][^,\r\n]*)?[,\r\n])|(?:[^",\r\n][^,\r\n]*)?[,\r\n]'
    ) AS tokens
    FROM texts
),
tokens AS (
    SELECT file_id, dataset_name, unnest(tokens) AS token,
        generate_subscripts(tokens, 1) AS token_no
    FROM scanned
),
fields AS (
    SELECT *,
        count(*) FILTER (token[-1] <> ',') OVER (
            PARTITION BY file_id ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS line_no,
        regexp_extract(token[:-2], '(?s)^(?:"((?:[^"]|"")*)")?(.*)$', ['inside', 'rest']) AS parts
    FROM tokens
),
records AS (
    SELECT file_id, dataset_name,
        row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS record_no,
        list(replace(parts.inside, '""', '"') || parts.rest ORDER BY token_no) AS fields,
        bool_or(regexp_full_match(token, '"([^"]|"")*')) AS unclosed
    FROM fields
    GROUP BY file_id, dataset_name, line_no
    HAVING sum(length(token)) > 1
)
SELECT *, first_value(fields) OVER (PARTITION BY file_id ORDER BY record_no) AS header FROM records
