SELECT loan_id, present(loan_amount) AS loan_amount, present(region) AS region
FROM loan_with_region
