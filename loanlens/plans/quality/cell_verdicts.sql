-- Whether each cell offends each usable rule, for every way in which rows are checked together.
-- uses: all_cells, infer_suite
WITH arrival_cells AS (
    SELECT c.* REPLACE ('loan_data' AS dataset_name), delivery_id, arrived_at
    FROM all_cells c JOIN loan_arrivals ON row_no = arrival_id
    WHERE dataset_name = 'loan_arrivals'
),
batches AS (
    SELECT unnest(['dataset', 'own']) AS scope, unnest(['stored', 'inferred']) AS suite,
        '' AS batch, *
    FROM all_cells WHERE dataset_name <> 'loan_arrivals'
    UNION ALL BY NAME
    SELECT 'day' AS scope, 'stored' AS suite, arrived_at::DATE::VARCHAR AS batch, *
    FROM arrival_cells
    UNION ALL BY NAME
    SELECT 'delivery' AS scope, 'stored' AS suite, delivery_id::VARCHAR AS batch, *
    FROM arrival_cells
    UNION ALL BY NAME
    SELECT 'arrivals' AS scope, 'inferred' AS suite, '' AS batch, * FROM arrival_cells
),
whole_ranges AS (
    SELECT dataset_name, column_name, min(cell::BIGINT) AS low, max(cell::BIGINT) AS high
    FROM all_cells WHERE stored_type = 'BIGINT' GROUP BY ALL
),
suites AS (
    SELECT 'stored' AS suite, * FROM stored_rules
    UNION ALL
    SELECT 'inferred', dataset_name, column_name, rule, coalesce(low::VARCHAR, min_value::VARCHAR),
        coalesce(high::VARCHAR, max_value::VARCHAR), regex
    FROM infer_suite LEFT JOIN whole_ranges USING (dataset_name, column_name)
),
rules AS (
    SELECT *, regexp_extract(rule, '^expect_column_values_to_(.*)', 1) AS kind,
        -- \s is widened to Unicode white space, first inside brackets and then elsewhere.
        replace(regexp_replace(regex, '(\[[^\]]*)\\s', '\1\\t-\\r\\x1c-\\x1f\\x85\\p{Z}', 'g'),
            '\s', '[\t-\r\x1c-\x1f\x85\p{Z}]') AS pattern
    FROM suites
),
usable AS (
    FROM rules
    WHERE kind IN ('not_be_null', 'be_unique')
       OR (kind = 'match_regex' AND TRY(regexp_matches('', pattern)) IS NOT NULL)
       OR (kind = 'be_between' AND coalesce(min_value, max_value) IS NOT NULL
           AND (min_value IS NULL) = (as_number(min_value) IS NULL)
           AND (max_value IS NULL) = (as_number(max_value) IS NULL))
),
valued AS (
    SELECT *, count(*) OVER (PARTITION BY scope, batch, dataset_name, column_name, cell) AS copies,
        coalesce(as_number(cell), CASE lower(cell) WHEN 'true' THEN 1 WHEN 'false' THEN 0 END) AS n,
        if(stored_type = 'BIGINT', TRY_CAST(cell AS BIGINT), NULL) AS whole
    FROM batches
)
SELECT scope, batch, dataset_name, column_name, rule, kind, stored_type, row_no, cell,
    CASE
        WHEN kind = 'not_be_null' THEN cell IS NULL
        WHEN cell IS NULL THEN false
        WHEN kind = 'be_unique' THEN copies > 1
        -- A closing $ also matches before a final line feed.
        WHEN kind = 'match_regex'
            THEN NOT regexp_matches(cell, regexp_replace(pattern, '([^\\])\$$', '\1\\n?$'))
        ELSE n IS NULL
            OR coalesce(whole < as_integer(min_value), n < as_number(min_value), false)
            OR coalesce(whole > as_integer(max_value), n > as_number(max_value), false)
    END AS offends
FROM valued JOIN usable USING (suite, dataset_name, column_name)
WHERE kind <> 'match_regex' OR stored_type = 'VARCHAR'
