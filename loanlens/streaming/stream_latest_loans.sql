-- uses: clean_arrivals
SELECT * EXCLUDE (arrival_id, delivery_id, arrived_at, as_of), as_of, arrival_id,
    count(*) OVER same_loan AS record_count
FROM clean_arrivals
WINDOW same_loan AS (PARTITION BY loan_id)
QUALIFY row_number() OVER (same_loan ORDER BY as_of DESC NULLS LAST, arrival_id DESC) = 1
