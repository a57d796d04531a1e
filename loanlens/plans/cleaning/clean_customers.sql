-- uses: decoded_ids
SELECT clean_id AS customer_id,
    present(emp_title) AS employee_title,
    coalesce(present(emp_length), 'Unknown') AS employment_length,
    present(home_ownership) AS home_ownership,
    present(verification_status) AS verification_status,
    as_number(annual_inc) AS annual_income,
    present(annual_inc_joint) AS annual_joint_income,
    present(addr_state) AS state,
    present(avg_cur_bal) AS average_current_balance,
    present(tot_cur_bal) AS total_current_balance
FROM customers JOIN decoded_ids ON customer_id = raw_id
