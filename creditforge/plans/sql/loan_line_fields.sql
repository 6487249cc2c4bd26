SELECT
    *,
    'loan_csv' AS source,
    'loan_id,account_id,date,amount,duration,payments,status' AS header,
    string_split(header, ',') AS column_names,
    CASE WHEN line_text <> header
        AND regexp_full_match(line_text || ',', '(("(?:[^"]|"")*"|[^",]*),){7}')
    THEN [
        nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS f
FROM loan_csv
