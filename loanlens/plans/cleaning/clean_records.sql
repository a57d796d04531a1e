-- The book's loans, which have no arrival_id, and the later records, cleaned alike.
-- uses: decoded_ids
SELECT arrival_id, delivery_id, arrived_at, as_of, loan_id,
    clean_id AS customer_id,
    present(loan_status) AS loan_status,
    present(loan_amount) AS loan_amount,
    first_digits_of(term) AS loan_term,
    as_number(int_rate) AS interest_rate,
    present(pymnt_plan) AS payment_plan,
    present(purpose) AS purpose,
    present(issue_year) AS issue_year
FROM (FROM loan_data UNION ALL BY NAME FROM loan_arrivals)
JOIN decoded_ids ON customer_id = raw_id
WHERE loan_id IS NOT NULL
