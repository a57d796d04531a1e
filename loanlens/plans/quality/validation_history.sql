-- uses: rule_results
WITH runs AS (
    SELECT 'day' AS scope, 'loan_data' AS dataset_name, arrived_at::DATE::VARCHAR AS batch,
        max(arrived_at) AS run_at
    FROM loan_arrivals GROUP BY ALL
),
outcomes AS (
    SELECT * REPLACE (coalesce(success, false) AS success)
    FROM runs
    JOIN stored_rules USING (dataset_name)
    LEFT JOIN rule_results USING (scope, batch, dataset_name, column_name, rule)
)
SELECT run_at, column_name, rule,
    strftime(run_at, 'validation_results/loan_data_results_%Y%m%d_%H%M%S.json') AS document_name,
    success, element_count, unexpected_count,
    NOT success AND lag(success, 1, false) OVER (PARTITION BY column_name, rule ORDER BY run_at)
        AS newly_failed
FROM outcomes
