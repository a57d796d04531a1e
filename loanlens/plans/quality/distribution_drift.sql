-- uses: clean_records
WITH numbers AS (
    SELECT arrival_id IS NULL AS is_baseline,
        unnest(['loan_amount', 'interest_rate']) AS column_name,
        unnest([loan_amount, interest_rate]) AS n
    FROM clean_records
),
sorted AS (
    SELECT column_name, list(n ORDER BY n) FILTER (is_baseline AND n IS NOT NULL) AS ns
    FROM numbers GROUP BY column_name
),
deciles AS (
    SELECT column_name, [ns[(k * len(ns) + 9) // 10] FOR k IN range(1, 10)] AS cuts FROM sorted
),
binned AS (
    SELECT is_baseline, column_name,
        if(n IS NULL, NULL, len([c FOR c IN cuts IF c < n]))::VARCHAR AS bin
    FROM numbers JOIN deciles USING (column_name)
    UNION ALL
    SELECT arrival_id IS NULL, unnest(['loan_status', 'purpose', 'loan_term']),
        unnest([loan_status, purpose, loan_term::VARCHAR])
    FROM clean_records
),
shares AS (
    SELECT column_name,
        count_if(is_baseline) / nullif(sum(count_if(is_baseline)) OVER same_column, 0) AS p,
        count_if(NOT is_baseline) / nullif(sum(count_if(NOT is_baseline)) OVER same_column, 0) AS q
    FROM binned GROUP BY column_name, bin
    WINDOW same_column AS (PARTITION BY column_name)
)
SELECT column_name, count(*) AS bin_count, max(abs(p - q)) AS max_shift,
    sum((greatest(q, 1e-4) - greatest(p, 1e-4)) * ln(greatest(q, 1e-4) / greatest(p, 1e-4)))
        FILTER (p + q IS NOT NULL) AS stability_index
FROM shares
GROUP BY column_name
