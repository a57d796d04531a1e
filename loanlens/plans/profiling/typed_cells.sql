-- One row per cell of the typed tables, with the value as text; only null and NaN are missing.
WITH wide AS (
    SELECT 'lineitem' AS table_name, COLUMNS(*)::VARCHAR FROM lineitem
    UNION ALL BY NAME SELECT 'events' AS table_name, COLUMNS(*)::VARCHAR FROM events
    UNION ALL BY NAME SELECT 'documents' AS table_name, COLUMNS(*)::VARCHAR FROM documents
    UNION ALL BY NAME SELECT 'embeddings' AS table_name, COLUMNS(*)::VARCHAR FROM embeddings
    UNION ALL BY NAME
    SELECT 'orders' AS table_name, coalesce(o_orderdate < '1998-01-01', false) AS is_baseline,
        COLUMNS(*)::VARCHAR
    FROM orders
)
SELECT table_name, column_name, is_baseline,
    CASE
        WHEN s.data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT') THEN 'INTEGER'
        WHEN s.data_type IN ('FLOAT', 'DOUBLE') OR s.data_type LIKE 'DECIMAL%)' THEN 'FLOAT'
        WHEN s.data_type LIKE 'TIMESTAMP%' THEN 'TIMESTAMP'
        WHEN s.data_type IN ('VARCHAR', 'BOOLEAN') THEN s.data_type
        ELSE 'TEXT'
    END AS kind,
    CASE
        WHEN kind = 'FLOAT' AND written IN ('nan', '-nan') THEN NULL
        WHEN kind IN ('FLOAT', 'TEXT') THEN regexp_replace(written, '-0\.0\b', '0.0', 'g')
        ELSE written
    END AS cell
FROM wide UNPIVOT INCLUDE NULLS (
    written FOR column_name IN (COLUMNS(* EXCLUDE (table_name, is_baseline)))
)
JOIN information_schema.columns s USING (table_name, column_name)
