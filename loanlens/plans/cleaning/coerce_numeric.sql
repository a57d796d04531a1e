-- uses: raw_cells
SELECT column_name, cell AS cell_text, as_number(cell) AS number_value,
    first_digits_of(cell) AS first_digits, count(*) AS row_count
FROM raw_cells
WHERE column_name IN ('annual_inc', 'int_rate', 'term') AND cell IS NOT NULL
GROUP BY column_name, cell
