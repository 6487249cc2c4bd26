SELECT
    column_name,
    value,
    count(*) AS n_rows,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value)::INT AS position
FROM (
    SELECT
        unnest(['status', 'has_card', 'type_disp', 'type_card']) AS column_name,
        unnest([status, if(date_card IS NULL, '0', '1'), type_disp, type_card]) AS value
    FROM $loan_clients
)
WHERE value IS NOT NULL
GROUP BY column_name, value
