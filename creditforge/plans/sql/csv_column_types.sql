SELECT
    source,
    file_name,
    column_name,
    count(field) AS n_values,
    CASE
        WHEN n_values = 0 THEN NULL
        WHEN bool_and(regexp_full_match(field, '-?[0-9]{1,18}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(field, ' *-?[0-9]+([.][0-9]+)? *')) THEN 'double'
        ELSE 'string'
    END AS inferred_type
FROM (
    SELECT source, file_name, unnest(column_names) AS column_name, unnest(f) AS field
    FROM (FROM $transaction_line_fields UNION ALL FROM $loan_line_fields)
)
GROUP BY source, file_name, column_name
