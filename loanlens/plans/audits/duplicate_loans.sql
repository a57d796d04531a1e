-- uses: clean_loans
SELECT loan_id, count(*) AS row_count, count(DISTINCT l) AS version_count,
    concat_ws(',',
        if(count(DISTINCT [customer_id]) > 1, 'customer_id', NULL),
        if(count(DISTINCT [interest_rate]) > 1, 'interest_rate', NULL),
        if(count(DISTINCT [issue_year]) > 1, 'issue_year', NULL),
        if(count(DISTINCT [loan_amount]) > 1, 'loan_amount', NULL),
        if(count(DISTINCT [loan_status]) > 1, 'loan_status', NULL),
        if(count(DISTINCT [loan_term]) > 1, 'loan_term', NULL),
        if(count(DISTINCT [payment_plan]) > 1, 'payment_plan', NULL),
        if(count(DISTINCT [purpose]) > 1, 'purpose', NULL)
    ) AS differing_columns
FROM clean_loans l
GROUP BY loan_id
HAVING count(*) > 1
