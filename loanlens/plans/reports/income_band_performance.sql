-- uses: clean_customers, classed_loans
WITH deciles AS (
    SELECT [ns[(k * len(ns) + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM (
        SELECT list(annual_income ORDER BY annual_income) AS ns
        FROM clean_customers WHERE annual_income IS NOT NULL
    )
),
banded AS (
    SELECT customer_id, annual_income,
        if(annual_income IS NULL, 0, 1 + len([c FOR c IN cuts IF c < annual_income]))::INT
            AS income_band
    FROM (SELECT *, (SELECT cuts FROM deciles) AS cuts FROM clean_customers)
),
extents AS (
    SELECT income_band, count(*) AS customer_count,
        min(annual_income) AS min_income, max(annual_income) AS max_income
    FROM banded GROUP BY income_band
),
outcomes AS (
    SELECT income_band, count(loan_id) AS pair_count,
        count(*) FILTER (risk = 'High') / nullif(count(loan_id), 0) AS high_risk_share,
        avg(loan_return) AS mean_return
    FROM banded b LEFT JOIN classed_loans l ON b.customer_id IS NOT DISTINCT FROM l.customer_id
    GROUP BY income_band
)
SELECT * FROM extents JOIN outcomes USING (income_band)
