-- uses: export_columns, export_cells
WITH cells AS (
    SELECT *, as_integer(cell) AS whole,
        coalesce(as_number(cell), CASE lower(cell) WHEN 'true' THEN 1 WHEN 'false' THEN 0 END) AS n,
        count(*) OVER (PARTITION BY dataset_name, column_name, cell) AS copies
    FROM export_cells
),
described AS (
    SELECT dataset_name, column_name,
        CASE
            WHEN count(record_no) = 0 THEN 'VARCHAR'
            WHEN count(whole) = count(*) THEN 'INTEGER'
            WHEN count(as_number(cell)) = count(cell) THEN 'FLOAT'
            WHEN count(*) FILTER (lower(cell) IN ('true', 'false')) = count(*) THEN 'BOOLEAN'
            ELSE 'VARCHAR'
        END AS data_type,
        count(cell) < count(record_no) AS nullable,
        count(DISTINCT cell) = count(cell) AND count(record_no) - count(cell) <= 1 AS uniqueness,
        if(data_type = 'INTEGER', min(whole)::VARCHAR, min(n)::VARCHAR) AS low,
        if(data_type = 'INTEGER', max(whole)::VARCHAR, max(n)::VARCHAR) AS high
    FROM export_columns LEFT JOIN cells USING (dataset_name, column_name)
    GROUP BY dataset_name, column_name
),
inferred AS (
    SELECT dataset_name, column_name, 'expect_column_values_to_' || kind AS rule,
        if(kind = 'be_between', low, NULL) AS min_value,
        if(kind = 'be_between', high, NULL) AS max_value,
        if(kind = 'match_regex', '^[A-Za-z0-9_\s]*$', NULL) AS regex
    FROM (
        SELECT *, unnest([
            if(nullable, NULL, 'not_be_null'), if(uniqueness, 'be_unique', NULL),
            if(data_type = 'VARCHAR', 'match_regex', if(low IS NULL, NULL, 'be_between'))
        ]) AS kind
        FROM described
    )
    WHERE kind IS NOT NULL
),
merged AS (
    SELECT *, 'inferred' AS origin FROM inferred
    UNION ALL
    SELECT *, 'kept' FROM stored_rules
    SEMI JOIN export_files USING (dataset_name)
    ANTI JOIN inferred USING (dataset_name, column_name, rule)
),
rules AS (
    SELECT *, regexp_extract(rule, '^expect_column_values_to_(.*)', 1) AS kind,
        replace(regexp_replace(regex, '(\[[^\]]*)\\s', '\1\\t-\\r\\x1c-\\x1f\\x85\\p{Z}', 'g'),
            '\s', '[\t-\r\x1c-\x1f\x85\p{Z}]') AS pattern,
        data_type IS NOT NULL AND CASE kind
            WHEN 'match_regex'
                THEN data_type IN ('VARCHAR', 'BOOLEAN') AND TRY(regexp_matches('', pattern)) NOTNULL
            WHEN 'be_between' THEN coalesce(min_value, max_value) IS NOT NULL
                AND (min_value IS NULL) = (as_number(min_value) IS NULL)
                AND (max_value IS NULL) = (as_number(max_value) IS NULL)
            ELSE kind IN ('not_be_null', 'be_unique')
        END AS usable
    FROM merged LEFT JOIN described USING (dataset_name, column_name)
),
results AS (
    SELECT dataset_name, column_name, rule, count(record_no) AS element_count,
        count(record_no) - count(cell) AS missing_count,
        count(record_no) FILTER (CASE
            WHEN kind = 'not_be_null' THEN cell IS NULL
            WHEN cell IS NULL THEN false
            WHEN kind = 'be_unique' THEN copies > 1
            WHEN kind = 'match_regex'
                THEN NOT regexp_matches(cell, regexp_replace(pattern, '([^\\])\$$', '\1\\n?$'))
            WHEN data_type = 'INTEGER'
                THEN coalesce(whole < as_integer(min_value), n < as_number(min_value), false)
                    OR coalesce(whole > as_integer(max_value), n > as_number(max_value), false)
            ELSE n IS NULL OR n < as_number(min_value) OR n > as_number(max_value)
        END) AS unexpected_count
    FROM (FROM rules WHERE usable) LEFT JOIN cells USING (dataset_name, column_name)
    GROUP BY dataset_name, column_name, rule
)
SELECT dataset_name, column_name, rule, data_type, nullable, uniqueness, origin,
    as_number(min_value) AS min_value, as_number(max_value) AS max_value, regex,
    if(rule IS NULL, NULL, coalesce(unexpected_count = 0, false)) AS success,
    element_count, missing_count, unexpected_count
FROM merged
LEFT JOIN results USING (dataset_name, column_name, rule)
FULL JOIN described USING (dataset_name, column_name)
