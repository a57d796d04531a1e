-- uses: loan_fact_table, clean_states
WITH listings AS (
    SELECT DISTINCT ON (state) * FROM clean_states ORDER BY region NULLS LAST, sub_region NULLS LAST
),
placed AS (
    SELECT coalesce(region, 'Unknown') AS region, coalesce(sub_region, 'Unknown') AS sub_region,
        coalesce(state, 'Unknown') AS state, loan_amount, interest_rate, loan_term
    FROM loan_fact_table LEFT JOIN listings USING (state)
    WHERE has_customer
)
SELECT CASE grouping(region, sub_region, state)
        WHEN 0 THEN 'state' WHEN 1 THEN 'sub_region' WHEN 3 THEN 'region' ELSE 'total'
    END AS geo_level,
    region, sub_region, state, count(*) AS pair_count,
    coalesce(sum(loan_amount), 0) AS total_amount,
    avg(interest_rate) AS mean_rate, avg(loan_term) AS mean_term
FROM placed
GROUP BY ROLLUP (region, sub_region, state)
HAVING count(*) > 0
