-- uses: end_to_end_run
SELECT *, stage_no <= 3 AS existed_at_stop FROM end_to_end_run
