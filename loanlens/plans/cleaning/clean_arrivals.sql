-- uses: clean_records
SELECT * FROM clean_records WHERE arrival_id IS NOT NULL
