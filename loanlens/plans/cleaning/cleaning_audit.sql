-- uses: decoded_ids
WITH raw_rows AS (
    SELECT 'customers' AS dataset_name, customer_id, true AS has_loan_id,
        (present(annual_inc) IS NOT NULL AND as_number(annual_inc) IS NULL)::INT AS unreadable,
        present(emp_length) IS NULL AS filled
    FROM customers
    UNION ALL
    SELECT 'loan_data', customer_id, loan_id IS NOT NULL,
        (present(term) IS NOT NULL AND first_digits_of(term) IS NULL)::INT
            + (present(int_rate) IS NOT NULL AND as_number(int_rate) IS NULL)::INT,
        false
    FROM loan_data
),
judged AS (
    SELECT *, present(customer_id) IS NULL AS no_id, raw_id IS NOT NULL AND has_loan_id AS kept
    FROM raw_rows LEFT JOIN decoded_ids ON customer_id = raw_id
)
SELECT dataset_name, count(kept) AS rows_in,
    count(*) FILTER (no_id) AS dropped_missing_id,
    count(*) FILTER (NOT no_id AND raw_id IS NULL) AS dropped_malformed_id,
    count(*) FILTER (raw_id IS NOT NULL AND NOT has_loan_id) AS dropped_no_loan_id,
    count(*) FILTER (kept) AS rows_out,
    count(*) FILTER (kept AND clean_id IS NULL) AS emptied_ids,
    coalesce(sum(unreadable) FILTER (kept), 0)::BIGINT AS unreadable_numbers,
    count(*) FILTER (kept AND filled) AS filled_unknown
FROM (VALUES ('customers'), ('loan_data')) AS names (dataset_name)
LEFT JOIN judged USING (dataset_name)
GROUP BY dataset_name
