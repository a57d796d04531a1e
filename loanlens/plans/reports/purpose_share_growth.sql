-- uses: clean_loans
WITH counts AS (
    SELECT purpose, issue_year, count(*) AS n FROM clean_loans
    WHERE purpose IS NOT NULL AND issue_year IS NOT NULL
    GROUP BY ALL
)
SELECT purpose, issue_year, n AS loan_count,
    n / (SELECT sum(o.n) FROM counts o WHERE o.issue_year = c.issue_year) AS year_share,
    (SELECT 1 + count(*) FROM counts o WHERE o.issue_year = c.issue_year AND o.n > c.n)::INT
        AS year_rank,
    (SELECT (c.n - o.n) / o.n FROM counts o
        WHERE o.purpose = c.purpose AND o.issue_year = c.issue_year - 1) AS growth,
    (SELECT sum(o.n) FROM counts o
        WHERE o.purpose = c.purpose AND o.issue_year <= c.issue_year)::BIGINT AS running_count
FROM counts c
