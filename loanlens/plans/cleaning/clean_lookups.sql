-- uses: clean_bookings, clean_states
SELECT 'loan_with_region' AS dataset_name, * FROM clean_bookings
UNION ALL BY NAME
SELECT 'state_with_region' AS dataset_name, * FROM clean_states
UNION ALL BY NAME
SELECT 'loan_purposes' AS dataset_name, present(purpose) AS purpose FROM loan_purposes
UNION ALL BY NAME
SELECT 'loan_count_yearwise' AS dataset_name, present(issue_year) AS issue_year, loan_count
FROM loan_count_yearwise
