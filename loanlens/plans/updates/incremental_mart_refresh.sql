-- uses: merge_arrivals, clean_customers
SELECT home_ownership, verification_status, count(*) AS pair_count,
    count(*) FILTER (
        loan_status IN ('Default', 'Charged Off', 'Late (16-30 days)', 'Late (31-120 days)')
    ) AS high_risk_count,
    avg(loan_amount * (1 + interest_rate)) AS mean_return
FROM merge_arrivals l JOIN clean_customers c ON l.customer_id IS NOT DISTINCT FROM c.customer_id
WHERE home_ownership IS NOT NULL AND verification_status IS NOT NULL
GROUP BY ALL
