-- uses: clean_loans, clean_customers, clean_bookings, clean_states
WITH children (link_name, key, found) AS (
    SELECT 'loan_customer', customer_id, customer_id IN (SELECT customer_id FROM clean_customers)
    FROM clean_loans
    UNION ALL SELECT 'loan_purpose', purpose, purpose IN (FROM loan_purposes) FROM clean_loans
    UNION ALL
    SELECT 'loan_year', issue_year, issue_year IN (SELECT issue_year FROM loan_count_yearwise)
    FROM clean_loans
    UNION ALL
    SELECT 'loan_booking', loan_id, loan_id IN (SELECT loan_id FROM clean_bookings) FROM clean_loans
    UNION ALL
    SELECT 'booking_loan', loan_id, loan_id IN (SELECT loan_id FROM clean_loans) FROM clean_bookings
    UNION ALL
    SELECT 'booking_region', region, region IN (SELECT region FROM clean_states) FROM clean_bookings
    UNION ALL
    SELECT 'customer_state', state, state IN (SELECT state FROM clean_states) FROM clean_customers
)
SELECT link_name, count(*) AS child_rows, count(*) - count(key) AS null_rows,
    count(key) FILTER (found IS NOT true) AS orphan_rows,
    count(DISTINCT key) FILTER (found IS NOT true) AS orphan_keys
FROM children
GROUP BY link_name
