-- uses: clean_loans, stream_latest_loans
SELECT * EXCLUDE (arrival_id, record_count),
    if(loan_id IN (SELECT loan_id FROM clean_loans), 'updated', 'inserted') AS merge_action
FROM stream_latest_loans
UNION ALL
SELECT *, NULL, 'unchanged' FROM clean_loans ANTI JOIN stream_latest_loans USING (loan_id)
