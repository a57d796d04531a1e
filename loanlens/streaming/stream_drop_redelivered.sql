-- uses: clean_arrivals
SELECT DISTINCT * EXCLUDE (arrival_id, delivery_id, arrived_at) FROM clean_arrivals
