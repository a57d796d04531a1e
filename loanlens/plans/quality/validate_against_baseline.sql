-- uses: infer_suite, rule_results
SELECT column_name, rule, min_value, max_value, success,
    element_count, missing_count, unexpected_count, unexpected_percent
FROM infer_suite JOIN rule_results USING (dataset_name, column_name, rule)
WHERE scope = 'arrivals'
