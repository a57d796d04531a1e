-- uses: dataset_names, run_quality_checks
SELECT dataset_name, coalesce(bool_and(r.success), true) AS success,
    count(rule) AS evaluated_expectations,
    count(*) FILTER (r.success) AS successful_expectations,
    count(*) FILTER (NOT r.success) AS unsuccessful_expectations,
    100 * avg(r.success::INT) AS success_percent
FROM dataset_names LEFT JOIN run_quality_checks r USING (dataset_name)
GROUP BY dataset_name
