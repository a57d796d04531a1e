-- uses: classed_loans, clean_customers
SELECT l.*, employment_length IS NOT NULL AS has_customer,
    home_ownership, employment_length, verification_status, annual_income, state
FROM classed_loans l LEFT JOIN clean_customers c ON l.customer_id IS NOT DISTINCT FROM c.customer_id
