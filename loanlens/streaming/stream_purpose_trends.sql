-- uses: clean_arrivals
SELECT purpose, issue_year, count(DISTINCT loan_id) AS distinct_loans,
    coalesce(purpose IN (FROM loan_purposes), false) AS is_listed
FROM clean_arrivals
WHERE purpose IS NOT NULL AND issue_year IS NOT NULL
GROUP BY purpose, issue_year
