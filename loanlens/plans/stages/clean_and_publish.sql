-- uses: clean_customers, clean_loans, clean_bookings, clean_states
WITH filled AS (
    SELECT 'customer_data' AS table_name, count(*) AS n, count(COLUMNS(*)) FROM clean_customers
    UNION ALL BY NAME
    SELECT 'loan_data' AS table_name, count(*) AS n, count(COLUMNS(*))
    FROM (SELECT * REPLACE (coalesce(loan_term::VARCHAR, 'Unknown') AS loan_term) FROM clean_loans)
    UNION ALL BY NAME
    SELECT 'loan_with_region' AS table_name, count(*) AS n, count(COLUMNS(*)) FROM clean_bookings
    UNION ALL BY NAME
    SELECT 'state_with_region' AS table_name, count(*) AS n, count(COLUMNS(*)) FROM clean_states
    UNION ALL BY NAME
    SELECT 'loan_purposes' AS table_name, count(*) AS n, count(present(purpose)) AS purpose
    FROM loan_purposes
    UNION ALL BY NAME
    SELECT 'loan_count_yearwise' AS table_name, count(*) AS n,
        count(present(issue_year)) AS issue_year, count(loan_count) AS loan_count
    FROM loan_count_yearwise
)
SELECT table_name, column_name, n AS table_rows, n - cells AS table_nulls,
    n AS csv_rows, n - cells AS csv_empty
FROM filled UNPIVOT (cells FOR column_name IN (COLUMNS(* EXCLUDE (table_name, n))))
