-- uses: classed_records
SELECT * EXCLUDE (arrival_id, delivery_id, arrived_at, as_of)
FROM classed_records
WHERE arrival_id IS NULL
