-- uses: load_metadata, rule_results, run_quality_checks, clean_and_publish, build_marts
WITH inferred AS (FROM rule_results WHERE scope = 'own'),
results AS (
    FROM inferred
    UNION ALL BY NAME
    FROM run_quality_checks ANTI JOIN inferred USING (dataset_name, column_name, rule)
)
SELECT 1 AS stage_no, 'catalog_datasets' AS output_name, count(*) AS row_count,
    NULL::BIGINT AS failed_count
FROM (SELECT dataset_name FROM catalog_datasets UNION FROM dataset_names)
UNION ALL
SELECT 1, 'catalog_columns', count(DISTINCT (dataset_id, column_name)), NULL
FROM (FROM catalog_columns UNION ALL BY NAME FROM load_metadata)
UNION ALL
SELECT unnest([2, 3]), dataset_name, count(rule), unnest([NULL, count(*) FILTER (NOT success)])
FROM dataset_names LEFT JOIN results USING (dataset_name)
GROUP BY dataset_name
UNION ALL
SELECT DISTINCT 4, table_name, table_rows, NULL FROM clean_and_publish
UNION ALL
SELECT 5, mart, count(*), NULL FROM build_marts GROUP BY mart
