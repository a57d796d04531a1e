-- uses: loan_fact_table
SELECT home_ownership, employment_length, verification_status, avg(f.loan_amount) AS loan_amount,
    printf('%.0f%%', avg((loan_approval = 'Approved')::DOUBLE) * 100) AS loan_approval_rate,
    coalesce(format('${:,.2f}', avg(f.loan_amount)), 'Unknown') AS average_loan_amount_usd
FROM loan_fact_table f
WHERE home_ownership IS NOT NULL AND verification_status IS NOT NULL
GROUP BY home_ownership, employment_length, verification_status
