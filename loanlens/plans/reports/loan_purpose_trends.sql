-- uses: clean_loans
SELECT purpose, issue_year, loan_count_by_purpose, loan_count
FROM (
    SELECT purpose, issue_year, count(*) AS loan_count_by_purpose
    FROM clean_loans LEFT JOIN loan_purposes USING (purpose)
    WHERE purpose IS NOT NULL AND issue_year IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN loan_count_yearwise USING (issue_year)
