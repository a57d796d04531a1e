-- uses: export_cells
WITH counted AS (
    SELECT dataset_name, column_name, cell, count(*) AS copies
    FROM export_cells WHERE cell IS NOT NULL GROUP BY ALL
),
sized AS (
    SELECT *, count(*) OVER own AS all_values, (sum(copies) OVER own)::BIGINT AS all_rows
    FROM counted WINDOW own AS (PARTITION BY dataset_name, column_name)
)
SELECT c.dataset_name AS child_dataset, c.column_name AS child_column,
    p.dataset_name AS parent_dataset, p.column_name AS parent_column,
    any_value(c.all_values) AS child_values, count(*) AS shared_values,
    shared_values / child_values AS containment,
    (any_value(c.all_rows) - sum(c.copies))::BIGINT AS orphan_rows,
    any_value(p.all_rows = p.all_values) AS parent_unique
FROM sized c JOIN sized p ON c.cell = p.cell AND c.dataset_name <> p.dataset_name
GROUP BY 1, 2, 3, 4
