-- uses: classed_records, classed_loans
SELECT DISTINCT ON (loan_id) loan_id, as_of, customer_id, loan_status, loan_amount
FROM classed_records
WHERE risk = 'High' AND as_of IS NOT NULL AND loan_id IN (
    SELECT loan_id FROM classed_loans GROUP BY loan_id HAVING bool_and(loan_approval = 'Approved'))
ORDER BY as_of, arrival_id
