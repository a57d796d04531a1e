-- uses: upload_columns
WITH renames (dataset_name, normal_name, new_name, is_renamed) AS (
    VALUES
        ('customers', 'emp_title', 'employee_title', true),
        ('customers', 'emp_length', 'employment_length', true),
        ('customers', 'annual_inc', 'annual_income', true),
        ('customers', 'annual_inc_joint', 'annual_joint_income', true),
        ('customers', 'addr_state', 'state', true),
        ('customers', 'avg_cur_bal', 'average_current_balance', true),
        ('customers', 'tot_cur_bal', 'total_current_balance', true),
        ('loan_data', 'term', 'loan_term', true),
        ('loan_data', 'int_rate', 'interest_rate', true),
        ('loan_data', 'pymnt_plan', 'payment_plan', true),
        ('loan_data', 'issue_d', NULL, true),
        ('loan_data', 'notes', NULL, true),
        ('state_with_region', 'subregion', 'sub_region', true)
)
SELECT file_id, column_no, raw_name, normal_name,
    if(is_renamed, new_name, normal_name) AS final_name,
    count(*) OVER (PARTITION BY file_id, normal_name) > 1 AS collides
FROM upload_columns
JOIN landing_files USING (file_id)
LEFT JOIN renames USING (dataset_name, normal_name)
