-- uses: loan_fact_table
SELECT home_ownership, verification_status,
    coalesce(format('{:,.2f}', avg(loan_return)), 'Unknown') AS average_return_usd,
    printf('%.2f%%', count(*) FILTER (risk = 'High') / count(*) * 100) AS default_rate_pct
FROM loan_fact_table
WHERE home_ownership IS NOT NULL AND verification_status IS NOT NULL
GROUP BY ALL
