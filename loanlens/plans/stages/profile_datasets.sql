-- uses: catalog_entries, infer_suite
WITH inferred AS (FROM infer_suite SEMI JOIN catalog_entries USING (dataset_name, column_name))
SELECT *, 'inferred' AS origin FROM inferred
UNION ALL
SELECT dataset_name, column_name, rule, as_number(min_value), as_number(max_value), regex, 'kept'
FROM stored_rules ANTI JOIN inferred USING (dataset_name, column_name, rule)
