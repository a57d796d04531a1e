-- uses: dataset_names, rule_results
SELECT dataset_name, column_name, rule, coalesce(r.success, false) AS success,
    element_count, missing_count, unexpected_count, unexpected_percent,
    CASE
        WHEN r.success IS NOT NULL THEN NULL
        WHEN data_type IS NULL THEN 'The dataset has no such column'
        WHEN rule = 'expect_column_values_to_be_between' THEN if(
            coalesce(min_value, max_value) IS NULL,
            'The range has no bounds', 'A bound is not a number')
        WHEN rule <> 'expect_column_values_to_match_regex' THEN 'The kind of rule is unknown'
        WHEN regex IS NULL THEN 'The rule has no pattern'
        WHEN data_type <> 'VARCHAR' THEN 'A pattern does not apply to ' || lower(data_type)
        ELSE 'The pattern is invalid'
    END AS error
FROM stored_rules
JOIN dataset_names USING (dataset_name)
LEFT JOIN (FROM rule_results WHERE scope = 'dataset') r USING (dataset_name, column_name, rule)
LEFT JOIN (
    SELECT table_name AS dataset_name, column_name, data_type FROM information_schema.columns
) USING (dataset_name, column_name)
