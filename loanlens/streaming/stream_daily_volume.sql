-- uses: classed_records
SELECT as_of::DATE AS as_of_day, loan_approval, count(*) AS record_count,
    coalesce(sum(loan_amount), 0) AS total_amount,
    count(*) FILTER (arrived_at > as_of + INTERVAL 24 HOUR) AS late_count
FROM classed_records
WHERE as_of IS NOT NULL
GROUP BY ALL
