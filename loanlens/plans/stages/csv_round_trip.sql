SELECT loan_id, present(customer_id) AS customer_id, present(loan_status) AS loan_status,
    present(loan_amount) AS loan_amount, present(term) AS term, present(int_rate) AS int_rate,
    present(pymnt_plan) AS pymnt_plan, present(purpose) AS purpose,
    present(issue_year) AS issue_year, present(issue_d) AS issue_d, present(notes) AS notes
FROM loan_data
