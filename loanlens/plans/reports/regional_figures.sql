-- Every combination of booking, state and loan rows, per region and per subregion.
-- uses: clean_bookings, clean_states, clean_loans
SELECT grouping(sub_region) = 1 AS is_whole_region, region, sub_region AS subregion,
    format('{:,d}', printf('%.0f', coalesce(sum(b.loan_amount), 0))::HUGEINT) AS loan_amount,
    coalesce(printf('%.2f%%', avg(l.interest_rate) * 100), 'Unknown') AS interest_rate,
    coalesce(printf('%02.0f', avg(l.loan_term)), 'Unknown') AS loan_term
FROM clean_bookings b
LEFT JOIN clean_states USING (region)
LEFT JOIN clean_loans l USING (loan_id)
WHERE region IS NOT NULL
GROUP BY region, ROLLUP (sub_region)
