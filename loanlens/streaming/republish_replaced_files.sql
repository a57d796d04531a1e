-- uses: upload_rows, csv_file_audit, decoded_ids
WITH uploaded AS (
    SELECT file_id, cells, cells['customer_id'] AS raw_id, cells['annual_inc'] AS income,
        cells['annual_inc_joint'] AS joint, cells['avg_cur_bal'] AS average,
        cells['tot_cur_bal'] AS total
    FROM upload_rows JOIN landing_files USING (file_id) JOIN csv_file_audit USING (file_id)
    WHERE dataset_name = 'customers' AND is_current
)
SELECT file_id, clean_id AS customer_id, cells['emp_title'] AS employee_title,
    coalesce(cells['emp_length'], 'Unknown') AS employment_length,
    cells['home_ownership'] AS home_ownership, cells['verification_status'] AS verification_status,
    as_number(income) AS annual_income, as_number(joint) AS annual_joint_income,
    cells['addr_state'] AS state,
    as_number(average) AS average_current_balance, as_number(total) AS total_current_balance
FROM uploaded JOIN decoded_ids USING (raw_id)
