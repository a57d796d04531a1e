-- uses: clean_arrivals
SELECT *, lag(loan_status) OVER (PARTITION BY loan_id ORDER BY as_of) AS previous_status
FROM (
    SELECT DISTINCT ON (loan_id, as_of) * FROM clean_arrivals
    WHERE as_of IS NOT NULL AND loan_status IS NOT NULL
    ORDER BY arrival_id DESC
)
