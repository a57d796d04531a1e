-- uses: clean_loans
SELECT customer_id, count(*) AS loan_rows
FROM clean_loans
WHERE customer_id IS NOT NULL
GROUP BY ALL
