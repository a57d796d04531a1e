-- uses: loan_fact_table
SELECT home_ownership, verification_status, purpose, issue_year, count(*) AS pair_count,
    coalesce(sum(loan_amount), 0) AS total_amount,
    count(*) FILTER (loan_approval = 'Approved') / count(*) AS approved_share,
    count(*) FILTER (risk = 'High') / count(*) AS high_risk_share,
    avg(loan_return) AS mean_return
FROM loan_fact_table
WHERE COLUMNS(['home_ownership', 'verification_status', 'purpose', 'issue_year']) IS NOT NULL
GROUP BY CUBE (home_ownership, verification_status, purpose, issue_year)
HAVING count(*) > 0
