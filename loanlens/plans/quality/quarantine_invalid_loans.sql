-- uses: cell_verdicts
SELECT loan_id, customer_id, count(*)::INT AS broken_count,
    string_agg(column_name || ':' || rule, ',' ORDER BY column_name || ':' || rule) AS broken_rules
FROM (SELECT *, row_number() OVER (ORDER BY loan_data) AS row_no FROM loan_data)
JOIN cell_verdicts USING (row_no)
WHERE scope = 'dataset' AND dataset_name = 'loan_data' AND offends
GROUP BY row_no, loan_id, customer_id
