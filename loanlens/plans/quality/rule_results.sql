-- uses: cell_verdicts
SELECT scope, batch, dataset_name, column_name, rule, NOT bool_or(offends) AS success,
    count(*) AS element_count, count(*) - count(cell) AS missing_count,
    count(*) FILTER (offends) AS unexpected_count,
    100 * unexpected_count / nullif(if(kind = 'not_be_null', count(*), count(cell)), 0)
        AS unexpected_percent
FROM cell_verdicts
GROUP BY scope, batch, dataset_name, column_name, rule, kind
