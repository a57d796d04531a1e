-- uses: clean_arrivals
SELECT * EXCLUDE (arrived_at) FROM clean_arrivals
