-- uses: clean_loans, clean_customers
SELECT column_name, list(measure ORDER BY measure) AS measures
FROM (FROM clean_loans UNION ALL BY NAME FROM clean_customers) UNPIVOT (
    measure FOR column_name IN (
        loan_amount, interest_rate, annual_income, average_current_balance, total_current_balance)
)
GROUP BY column_name
