-- uses: classed_loans
SELECT issue_year, loan_term,
    count(*) FILTER (loan_approval = 'Approved') AS approved_count,
    count(*) FILTER (loan_approval = 'Late') AS late_count,
    count(*) FILTER (loan_approval = 'Defaulted') AS defaulted_count,
    count(*) FILTER (loan_approval = 'Other') AS other_count,
    coalesce(sum(loan_amount), 0) AS total_amount,
    coalesce(sum(loan_amount) FILTER (loan_approval = 'Defaulted'), 0) AS defaulted_amount,
    sum(loan_amount * interest_rate) FILTER (loan_amount > 0)
        / sum(loan_amount) FILTER (loan_amount > 0 AND interest_rate IS NOT NULL) AS weighted_rate
FROM classed_loans
WHERE issue_year IS NOT NULL AND loan_term IS NOT NULL
GROUP BY ALL
