-- Every well-formed customer id of the tables and uploads, decoded byte by byte.
-- uses: upload_cells
WITH raw_ids AS (
    SELECT customer_id AS raw_id FROM customers
    UNION SELECT customer_id FROM loan_data
    UNION SELECT customer_id FROM loan_arrivals
    UNION SELECT cell FROM upload_cells WHERE normal_name = 'customer_id'
),
literals AS (
    SELECT raw_id,
        regexp_extract_all(raw_id[3:-2], '\\x..|\\[0-7]{1,3}|\\[\\''"abfnrtv]|.') AS tokens
    FROM raw_ids
    WHERE regexp_full_match(raw_id, '[\x01-\x09\x0b\x0c\x0e-\x7f]*')
      AND (regexp_full_match(raw_id, 'b''([^\\'']|\\x[[:xdigit:]]{2}|\\[^x])*''')
        OR regexp_full_match(raw_id, 'b"([^\\"]|\\x[[:xdigit:]]{2}|\\[^x])*"'))
),
decoded AS (
    SELECT raw_id, [
        CASE
            WHEN length(t) = 1 THEN ascii(t)
            WHEN t[2] = 'x' THEN ('0x' || t[3:])::INT
            WHEN t[2] BETWEEN '0' AND '7'
                THEN (t[2:]::INT // 100 * 64 + t[2:]::INT // 10 % 10 * 8 + t[2:]::INT % 10) % 256
            WHEN contains('abtnvfr', t[2]) THEN 6 + strpos('abtnvfr', t[2])::INT
            ELSE ascii(t[2])
        END FOR t IN tokens] AS bytes
    FROM literals
)
SELECT raw_id, bytes,
    nullif(array_to_string([chr(b) FOR b IN bytes IF chr(b) ~ '[A-Za-z0-9]'], ''), '') AS clean_id
FROM decoded
