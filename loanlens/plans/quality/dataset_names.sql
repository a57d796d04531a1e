SELECT unnest([
    'customers', 'loan_data', 'loan_with_region', 'state_with_region', 'loan_purposes',
    'loan_count_yearwise'
]) AS dataset_name
