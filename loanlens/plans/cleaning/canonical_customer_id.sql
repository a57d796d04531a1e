-- uses: decoded_ids
WITH raw_ids AS (
    SELECT customer_id AS raw_id FROM customers UNION SELECT customer_id FROM loan_data
)
SELECT raw_id, bytes IS NOT NULL AS well_formed,
    if(well_formed, coalesce(array_to_string([printf('%02x', b) FOR b IN bytes], ''), ''), NULL)
        AS bytes_hex,
    -- Code page 866: two runs of Cyrillic letters, box drawing between them, and other signs.
    if(well_formed, coalesce(array_to_string([
        CASE
            WHEN b < 128 THEN chr(b)
            WHEN b < 176 THEN chr(b + 912)
            WHEN b < 224 THEN substr('░▒▓│┤╡╢╖╕╣║╗╝╜╛┐└┴┬├─┼╞╟╚╔╩╦╠═╬╧╨╤╥╙╘╒╓╫╪┘┌█▄▌▐▀', b - 175, 1)
            WHEN b < 240 THEN chr(b + 864)
            ELSE substr('ЁёЄєЇїЎў°∙·√№¤■' || chr(160), b - 239, 1)
        END FOR b IN bytes], ''), ''), NULL) AS decoded_text,
    clean_id AS customer_id
FROM raw_ids LEFT JOIN decoded_ids USING (raw_id)
WHERE present(raw_id) IS NOT NULL
