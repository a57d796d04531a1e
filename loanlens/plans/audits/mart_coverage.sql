-- uses: clean_loans, clean_customers, clean_bookings, clean_states
WITH weights (mart, weight) AS (
    -- A cleaned employment length is never null, so these two marts weigh loans alike.
    SELECT unnest(['approval_rate', 'performance_by_segment']), (
        SELECT count(*) FROM clean_customers c
        WHERE c.customer_id IS NOT DISTINCT FROM l.customer_id
          AND home_ownership IS NOT NULL AND verification_status IS NOT NULL)
    FROM clean_loans l
    UNION ALL
    SELECT 'regional_loan_trends', (region IS NOT NULL)::INT
        * (SELECT greatest(count(*), 1) FROM clean_states s WHERE s.region = b.region)
        * (SELECT greatest(count(*), 1) FROM clean_loans l WHERE l.loan_id = b.loan_id)
    FROM clean_bookings b
    UNION ALL
    SELECT 'loan_purpose_trends', (purpose IS NOT NULL AND issue_year IS NOT NULL)::INT
        * (SELECT greatest(count(*), 1) FROM loan_purposes p WHERE p.purpose = l.purpose)
    FROM clean_loans l
)
SELECT mart, count(*) AS input_rows, count(*) FILTER (weight = 0) AS dropped_rows,
    count(*) FILTER (weight = 1) AS single_rows, count(*) FILTER (weight > 1) AS multiplied_rows,
    sum(weight)::BIGINT AS total_weight
FROM weights
GROUP BY mart
