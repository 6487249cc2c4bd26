SELECT
    source,
    line_id,
    file_name,
    line_text,
    CASE
        WHEN f IS NULL THEN 'does not split into ' || len(column_names) || ' fields'
        ELSE 'invalid ' || [
            column_names[i] FOR i IN range(1, len(f) + 1) IF NOT CASE
                WHEN i <= 2 THEN regexp_full_match(coalesce(f[i], ''), '[0-9]{1,18}')
                WHEN i = 3 THEN regexp_full_match(coalesce(f[i], ''), '[0-9]{6}')
                    AND try_strptime('19' || f[i], '%Y%m%d') IS NOT NULL
                WHEN source = 'loan_csv' AND i IN (4, 5, 6)
                    THEN regexp_full_match(coalesce(f[i], '0'), '[0-9]{1,9}')
                WHEN source = 'trans_csv' AND i IN (6, 7)
                    THEN regexp_full_match(coalesce(f[i], '0'), ' *-?[0-9]+([.][0-9]+)? *')
                ELSE true
            END
        ][1]
    END AS reason
FROM $delivered_lines
WHERE date IS NULL AND line_text NOT IN (header, '')
