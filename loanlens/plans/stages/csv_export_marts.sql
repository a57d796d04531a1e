-- uses: build_marts
SELECT mart,
    row_number() OVER (
        PARTITION BY mart
        ORDER BY home_ownership, employment_length, verification_status, region, purpose,
            issue_year, loan_count NULLS LAST
    ) AS row_no,
    * EXCLUDE (mart)
FROM build_marts
