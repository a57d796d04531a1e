-- uses: classed_records, clean_customers
SELECT home_ownership, employment_length, verification_status, count(*) AS pair_count,
    avg((loan_approval = 'Approved')::DOUBLE) AS approved_share, avg(loan_amount) AS mean_amount
FROM classed_records l JOIN clean_customers c ON l.customer_id IS NOT DISTINCT FROM c.customer_id
WHERE arrival_id IS NOT NULL AND home_ownership IS NOT NULL AND verification_status IS NOT NULL
GROUP BY ALL
