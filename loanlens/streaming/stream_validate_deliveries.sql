-- uses: cell_verdicts
SELECT delivery_id, count(DISTINCT arrival_id) AS record_count,
    count(DISTINCT row_no) AS offending_records,
    count(DISTINCT column_name || ':' || rule) AS failed_rules,
    failed_rules = 0 AS success
FROM loan_arrivals
LEFT JOIN (FROM cell_verdicts WHERE scope = 'delivery' AND offends) ON row_no = arrival_id
GROUP BY delivery_id
