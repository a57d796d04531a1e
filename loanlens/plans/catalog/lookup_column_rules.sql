-- uses: catalog_entries
WITH parsed AS (
    SELECT *, json_extract(TRY_CAST(validation_rules AS JSON), '$[*]') AS elements,
        if(list_bool_and([json_type(e) IS NOT DISTINCT FROM 'OBJECT' FOR e IN elements]),
            range(1, len(elements) + 1), [0]) AS numbers
    FROM catalog_entries
),
unpacked AS (
    SELECT *, elements[rule_no] ->> 'rule' AS rule, elements[rule_no] ->> 'regex' AS pattern,
        elements[rule_no] ->> 'min' AS low, elements[rule_no] ->> 'max' AS high
    FROM (SELECT *, unnest(numbers)::INT AS rule_no FROM parsed)
)
SELECT dataset_name, column_name, rule_no, data_type, nullable, uniqueness, rule,
    as_number(low) AS min_value, as_number(high) AS max_value, pattern AS regex,
    stored_rules.rule IS NOT NULL AS in_suite
FROM unpacked LEFT JOIN stored_rules USING (dataset_name, column_name, rule)
