-- uses: catalog_entries
SELECT dataset_name, column_name, data_type, count(rule) AS rule_count,
    coalesce(string_agg(rule, ',' ORDER BY rule), '') AS rule_names
FROM catalog_entries LEFT JOIN stored_rules USING (dataset_name, column_name)
GROUP BY ALL
