-- uses: cell_verdicts
WITH offending AS (
    SELECT *, if(stored_type = 'VARCHAR', cell, NULL) AS value_text,
        if(stored_type = 'VARCHAR', NULL, TRY_CAST(cell AS DOUBLE)) AS value_number
    FROM cell_verdicts
    WHERE scope = 'dataset' AND offends AND kind <> 'not_be_null'
)
SELECT dataset_name, column_name, rule,
    (row_number() OVER (
        PARTITION BY dataset_name, column_name, rule ORDER BY value_text, value_number
    ))::INT AS sample_no,
    value_text, value_number
FROM offending
QUALIFY sample_no <= 20
