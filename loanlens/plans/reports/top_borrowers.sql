-- uses: clean_customers, classed_loans
SELECT state,
    (row_number() OVER (PARTITION BY state ORDER BY total_amount DESC, customer_id))::INT
        AS state_rank,
    totals.*
FROM (
    SELECT customer_id, count(*) AS loan_count, coalesce(sum(loan_amount), 0) AS total_amount,
        coalesce(sum(loan_amount) FILTER (risk = 'High'), 0) AS high_risk_amount
    FROM classed_loans GROUP BY customer_id
) totals
JOIN (SELECT DISTINCT customer_id, state FROM clean_customers) USING (customer_id)
WHERE state IS NOT NULL
QUALIFY state_rank <= 10
