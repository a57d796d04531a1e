-- uses: csv_round_trip
SELECT * FROM csv_round_trip
