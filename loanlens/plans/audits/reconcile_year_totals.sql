-- uses: clean_loans
SELECT issue_year, count(loan_id) AS loan_rows, count(DISTINCT loan_id) AS distinct_loans,
    sum(loan_count)::BIGINT AS supplied_count, distinct_loans - supplied_count AS difference
FROM (FROM clean_loans UNION ALL BY NAME FROM loan_count_yearwise)
WHERE NOT isnan(issue_year)
GROUP BY issue_year
