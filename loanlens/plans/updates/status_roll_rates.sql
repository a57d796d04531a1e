-- uses: status_reports
SELECT previous_status AS from_status, loan_status AS to_status, count(*) AS move_count,
    count(*) / sum(count(*)) OVER (PARTITION BY previous_status) AS roll_rate,
    coalesce(sum(loan_amount), 0) AS moved_amount
FROM status_reports
WHERE previous_status IS NOT NULL
GROUP BY previous_status, loan_status
