-- uses: status_reports
SELECT loan_id, period_no::INT AS period_no, loan_status, min(as_of) AS valid_from,
    lead(min(as_of)) OVER (PARTITION BY loan_id ORDER BY period_no) AS valid_to,
    count(*) AS report_count
FROM (
    SELECT *, count(*) FILTER (loan_status IS DISTINCT FROM previous_status)
        OVER (PARTITION BY loan_id ORDER BY as_of) AS period_no
    FROM status_reports
)
GROUP BY loan_id, period_no, loan_status
