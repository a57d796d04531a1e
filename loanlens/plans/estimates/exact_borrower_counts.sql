-- uses: clean_loans
SELECT purpose, issue_year, count(*) AS loan_rows, count(DISTINCT customer_id) AS borrowers
FROM clean_loans
WHERE purpose IS NOT NULL AND issue_year IS NOT NULL AND customer_id IS NOT NULL
GROUP BY CUBE (purpose, issue_year)
