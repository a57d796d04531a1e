-- uses: clean_records
SELECT *,
    CASE
        WHEN loan_status IN ('Fully Paid', 'Current') THEN 'Approved'
        WHEN loan_status IN ('Default', 'Charged Off') THEN 'Defaulted'
        WHEN loan_status IN ('Late (16-30 days)', 'Late (31-120 days)') THEN 'Late'
        ELSE 'Other'
    END AS loan_approval,
    CASE loan_approval WHEN 'Approved' THEN 'Low' WHEN 'Other' THEN NULL ELSE 'High' END AS risk,
    loan_amount * (1 + interest_rate) AS loan_return
FROM clean_records
