-- uses: catalog_entries, column_metadata
SELECT dataset_name, column_name,
    CASE
        WHEN o.data_type IS NULL THEN 'added'
        WHEN n.data_type IS NULL THEN 'removed'
        WHEN (o.data_type, o.nullable, o.uniqueness) = (n.data_type, n.nullable, n.uniqueness)
            THEN 'same'
        ELSE 'changed'
    END AS drift,
    o.data_type AS old_type, n.data_type AS new_type,
    o.nullable AS old_nullable, n.nullable AS new_nullable,
    o.uniqueness AS old_uniqueness, n.uniqueness AS new_uniqueness
FROM (FROM catalog_entries SEMI JOIN column_metadata USING (dataset_name)) o
FULL JOIN column_metadata n USING (dataset_name, column_name)
