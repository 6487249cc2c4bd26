SELECT
    line_id,
    try_cast(f[1] AS BIGINT) AS loan_id,
    try_cast(f[2] AS BIGINT) AS account_id,
    try_strptime('19' || f[3], '%Y%m%d')::DATE AS date,
    try_cast(f[4] AS INT) AS amount,
    try_cast(f[5] AS INT) AS duration,
    try_cast(f[6] AS DOUBLE) AS payments,
    replace(f[7], '"', '') AS status
FROM $loan_line_fields
WHERE regexp_full_match(f[1], '[0-9]{1,18}')
    AND regexp_full_match(f[2], '[0-9]{1,18}')
    AND regexp_full_match(f[3], '[0-9]{6}')
    AND date IS NOT NULL
    AND regexp_full_match(coalesce(f[4], '0'), '[0-9]{1,9}')
    AND regexp_full_match(coalesce(f[5], '0'), '[0-9]{1,9}')
    AND regexp_full_match(coalesce(f[6], '0'), '[0-9]{1,9}')
