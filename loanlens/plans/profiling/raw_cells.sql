-- uses: all_cells
SELECT * FROM all_cells WHERE dataset_name <> 'loan_arrivals'
