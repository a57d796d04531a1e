-- uses: approval_rate, regional_loan_trends, loan_purpose_trends, performance_by_segment
SELECT mart, home_ownership, employment_length, verification_status, region, purpose, issue_year,
    loan_approval_rate, average_loan_amount_usd, loan_amount, interest_rate, loan_term,
    loan_count_by_purpose, loan_count, average_return_usd, default_rate_pct
FROM (
    SELECT 'approval_rate' AS mart, * EXCLUDE (loan_amount) FROM approval_rate
    UNION ALL BY NAME SELECT 'regional_loan_trends' AS mart, * FROM regional_loan_trends
    UNION ALL BY NAME SELECT 'loan_purpose_trends' AS mart, * FROM loan_purpose_trends
    UNION ALL BY NAME SELECT 'performance_by_segment' AS mart, * FROM performance_by_segment
)
