-- Where the fixed phrases stand in each document. The templates' findings are not stated here.
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
),
places AS (
    SELECT doc_id, generate_subscripts(words, 1) - 1 AS start, unnest([
        CASE
            WHEN words[i:i + 3] = ['under', 'the', 'mit', 'license'] THEN 'mit'
            WHEN words[i:i + 3] = ['apache', 'license', 'version', '2'] THEN 'apache-2'
            WHEN words[i:i + 2] = ['cc', 'by', 'nc'] THEN 'cc-by-nc'
        END
        FOR i IN generate_series(1, len(words))
    ]) AS label
    FROM worded
)
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base,
    min(start) AS first_word, max(start) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (doc_id)
GROUP BY doc_id
