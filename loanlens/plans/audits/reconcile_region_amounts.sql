-- uses: clean_loans, clean_bookings
WITH book AS (
    SELECT loan_id, list_sort(list(DISTINCT loan_amount)) AS amounts, max(loan_amount) AS greatest
    FROM clean_loans GROUP BY loan_id
),
booked AS (
    SELECT loan_id, list_sort(list(DISTINCT loan_amount)) AS amounts, max(loan_amount) AS greatest,
        count(DISTINCT region) AS regions
    FROM clean_bookings WHERE loan_id IS NOT NULL GROUP BY loan_id
)
SELECT loan_id,
    CASE
        WHEN booked.amounts IS NULL THEN 'no_region_row'
        WHEN book.amounts IS NULL THEN 'no_loan'
        WHEN book.amounts IS DISTINCT FROM booked.amounts THEN 'amount_differs'
        WHEN regions > 1 THEN 'several_regions'
    END AS finding,
    book.greatest AS book_amount, booked.greatest AS region_amount,
    coalesce(regions, 0) AS region_count
FROM book FULL JOIN booked USING (loan_id)
WHERE finding IS NOT NULL
