-- Every day is merged on its own, from the records that had arrived by its end.
-- uses: classed_records
WITH days AS (SELECT DISTINCT arrived_at::DATE AS snapshot_day FROM loan_arrivals),
known AS (
    SELECT * FROM days JOIN classed_records ON coalesce(arrived_at::DATE <= snapshot_day, true)
    QUALIFY rank() OVER (
        PARTITION BY snapshot_day, loan_id
        ORDER BY as_of DESC NULLS LAST, arrival_id DESC NULLS LAST
    ) = 1
)
SELECT snapshot_day, purpose, loan_approval, count(*) AS loan_count,
    coalesce(sum(loan_amount), 0) AS total_amount, avg(loan_return) AS mean_return
FROM known
GROUP BY ALL
