-- uses: upload_rows
SELECT file_id, cells['loan_id'] AS loan_id, cells['customer_id'] AS customer_id,
    cells['loan_status'] AS loan_status, cells['loan_amount'] AS loan_amount,
    cells['term'] AS term, cells['int_rate'] AS int_rate, cells['pymnt_plan'] AS pymnt_plan,
    cells['purpose'] AS purpose, cells['issue_year'] AS issue_year, cells['issue_d'] AS issue_d,
    cells['notes'] AS notes
FROM upload_rows JOIN landing_files USING (file_id)
WHERE dataset_name = 'loan_data'
