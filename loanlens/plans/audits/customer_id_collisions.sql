-- uses: decoded_ids, clean_loans
SELECT coalesce(clean_id, '') AS customer_id, count(DISTINCT bytes) AS byte_strings,
    count(*) AS customer_rows,
    (SELECT count(*) FROM clean_loans l WHERE l.customer_id IS NOT DISTINCT FROM clean_id)
        AS loan_rows
FROM customers c JOIN decoded_ids ON c.customer_id = raw_id
GROUP BY clean_id
HAVING byte_strings > 1
