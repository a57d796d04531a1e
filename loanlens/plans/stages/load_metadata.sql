-- uses: dataset_names, catalog_entries, column_metadata
WITH registered AS (
    FROM catalog_datasets
    UNION ALL
    SELECT row_number() OVER (ORDER BY dataset_name) + (
            SELECT coalesce(max(dataset_id), 0)
            FROM (FROM catalog_datasets UNION ALL BY NAME FROM catalog_columns)),
        dataset_name,
        'active-processing/' || replace(dataset_name, 'state_with_region', 'state_region') || '.csv'
    FROM dataset_names ANTI JOIN catalog_datasets USING (dataset_name)
)
SELECT dataset_name, column_name, r.dataset_id, r.path,
    coalesce(n.data_type, o.data_type) AS data_type,
    coalesce(n.nullable, o.nullable) AS nullable,
    coalesce(n.uniqueness, o.uniqueness) AS uniqueness,
    validation_rules
FROM catalog_entries o
FULL JOIN column_metadata n USING (dataset_name, column_name)
JOIN registered r USING (dataset_name)
