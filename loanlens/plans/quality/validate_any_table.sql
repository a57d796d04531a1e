-- uses: typed_cells
WITH cells AS (
    SELECT *, if(kind IN ('INTEGER', 'FLOAT'), TRY_CAST(cell AS DOUBLE), NULL) AS n,
        count(cell) OVER (PARTITION BY is_baseline, column_name, cell) AS copies
    FROM typed_cells WHERE table_name = 'orders'
),
learned AS (
    SELECT column_name, min(n) AS low, max(n) AS high, [
        if(count(cell) = count(*), 'not_be_null', NULL),
        if(max(copies) <= 1 AND count(*) - count(cell) <= 1, 'be_unique', NULL),
        if(count(n) > 0, 'be_between', NULL),
        if(kind = 'VARCHAR', 'match_regex', NULL)] AS tests
    FROM cells WHERE is_baseline GROUP BY column_name, kind
),
judged AS (
    SELECT *, CASE test
            WHEN 'not_be_null' THEN cell IS NULL
            WHEN 'be_unique' THEN copies > 1
            WHEN 'be_between' THEN n NOT BETWEEN low AND high
            ELSE NOT regexp_full_match(cell, '[A-Za-z0-9_\t-\r\x1c-\x1f\x85\p{Z}]*')
        END AS offends
    FROM (SELECT *, unnest(tests) AS test FROM learned) JOIN cells USING (column_name)
    WHERE test IS NOT NULL AND NOT is_baseline
)
SELECT column_name, 'expect_column_values_to_' || test AS rule,
    if(test = 'be_between', low, NULL) AS min_value,
    if(test = 'be_between', high, NULL) AS max_value,
    count(*) FILTER (offends) = 0 AS success,
    count(*) AS element_count, count(*) FILTER (offends) AS unexpected_count
FROM judged
GROUP BY column_name, test, low, high
