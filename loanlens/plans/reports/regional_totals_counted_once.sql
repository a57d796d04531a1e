-- uses: clean_bookings, clean_loans
WITH totals AS (
    SELECT region, count(*) AS row_count,
        count(*) FILTER (loan_id IN (SELECT loan_id FROM clean_loans)) AS matched_count,
        coalesce(sum(loan_amount), 0) AS total_amount
    FROM clean_bookings WHERE region IS NOT NULL GROUP BY region
),
means AS (
    SELECT region, avg(interest_rate) AS mean_rate, avg(loan_term) AS mean_term
    FROM clean_bookings JOIN clean_loans USING (loan_id) GROUP BY region
)
SELECT * FROM totals LEFT JOIN means USING (region)
