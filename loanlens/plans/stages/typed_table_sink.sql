-- uses: clean_customers, clean_loans
WITH cleaned (table_name, names, kinds, cells) AS (
    SELECT 'customer_data', json_keys(to_json(c)),
        [UNPACK(typeof(COLUMNS(*)))], [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM clean_customers c
    UNION ALL
    SELECT 'loan_data', json_keys(to_json(l)),
        [UNPACK(typeof(COLUMNS(*)))], [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM clean_loans l
),
judged AS (
    SELECT table_name, len([c FOR c IN cells IF length(c) > 255]) = 0 AS fits,
        generate_subscripts(cells, 1)::INT AS column_no,
        unnest(names) AS column_name, unnest(kinds) AS kind, unnest(cells) AS cell
    FROM cleaned
)
SELECT table_name, column_name, column_no,
    if(kind = 'VARCHAR', 'VARCHAR(255)', kind) AS sql_type,
    count(*) FILTER (length(cell) > 255) AS too_long_count,
    count(*) FILTER (fits) AS rows_written,
    count(*) FILTER (fits AND cell IS NULL) AS null_count
FROM judged
GROUP BY ALL
