-- The first run checks the stored rules. The second checks those kept and those inferred.
-- uses: dataset_names, profile_datasets, rule_results, cell_verdicts
WITH checked AS (
    SELECT 1 AS run_no, 'dataset' AS scope, dataset_name, column_name, rule,
        as_number(min_value) AS min_value, as_number(max_value) AS max_value, regex
    FROM stored_rules
    UNION ALL
    SELECT 2, if(origin = 'kept', 'dataset', 'own'), * EXCLUDE (origin) FROM profile_datasets
),
offenders AS (
    SELECT scope, dataset_name, column_name, rule,
        if(stored_type = 'VARCHAR', cell, NULL) AS value_text,
        if(stored_type = 'VARCHAR', NULL, TRY_CAST(cell AS DOUBLE)) AS value_number,
        row_number() OVER (
            PARTITION BY scope, dataset_name, column_name, rule ORDER BY value_text, value_number
        ) AS place
    FROM cell_verdicts
    WHERE offends AND kind <> 'not_be_null'
    QUALIFY place <= 20
)
SELECT run_no, dataset_name, column_name, rule, coalesce(place, 0)::INT AS sample_no,
    min_value, max_value, regex, coalesce(success, false) AS success,
    element_count, unexpected_count, value_text, value_number
FROM checked
JOIN dataset_names USING (dataset_name)
LEFT JOIN rule_results USING (scope, dataset_name, column_name, rule)
LEFT JOIN offenders USING (scope, dataset_name, column_name, rule)
