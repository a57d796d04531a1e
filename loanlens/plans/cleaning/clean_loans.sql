-- uses: clean_records
SELECT * EXCLUDE (arrival_id, delivery_id, arrived_at, as_of)
FROM clean_records
WHERE arrival_id IS NULL
