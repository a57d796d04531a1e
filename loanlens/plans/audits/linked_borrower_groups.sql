-- uses: clean_records
WITH RECURSIVE held AS (SELECT DISTINCT loan_id, customer_id FROM clean_records),
links AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS other
    FROM held a JOIN held b USING (loan_id)
    WHERE a.customer_id <> b.customer_id
),
-- Only an id that is less than all its neighbours can be the least of its group.
reached AS (
    SELECT customer_id, customer_id AS origin FROM links
    GROUP BY customer_id HAVING customer_id < min(other)
    UNION
    SELECT other, origin FROM reached JOIN links USING (customer_id) WHERE origin < other
)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY customer_id
