SELECT
    *,
    'trans_csv' AS source,
    'trans_id;account_id;date;type;operation;amount;balance;k_symbol;bank;account' AS header,
    string_split(header, ';') AS column_names,
    CASE WHEN line_text <> header
        AND regexp_full_match(line_text || ';', '(("(?:[^"]|"")*"|[^";]*);){10}')
    THEN [
        nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^";]*);', 1)
    ] END AS f
FROM trans_csv
