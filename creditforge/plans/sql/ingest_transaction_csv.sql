SELECT
    line_id,
    try_cast(f[1] AS BIGINT) AS trans_id,
    try_cast(f[2] AS BIGINT) AS account_id,
    try_strptime('19' || f[3], '%Y%m%d')::DATE AS date,
    CASE replace(f[4], '"', '')
        WHEN 'PRIJEM' THEN 'credit'
        WHEN 'VYDAJ' THEN 'withdrawal'
        ELSE replace(f[4], '"', '')
    END AS type,
    CASE replace(f[5], '"', '')
        WHEN 'VYBER KARTOU' THEN 'creditcard_wd'
        WHEN 'VKLAD' THEN 'credit_in_cash'
        WHEN 'PREVOD Z UCTU' THEN 'coll_from_bank'
        WHEN 'VYBER' THEN 'cash_wd'
        WHEN 'PREVOD NA UCET' THEN 'remi_to_bank'
        ELSE replace(f[5], '"', '')
    END AS operation,
    try_cast(trim(f[6]) AS DOUBLE) AS amount,
    try_cast(trim(f[7]) AS DOUBLE) AS balance,
    CASE replace(f[8], '"', '')
        WHEN 'POJISTNE' THEN 'insurrance_paymt'
        WHEN 'SLUZBY' THEN 'paymt_for_stmt'
        WHEN 'UROK' THEN 'interest_credited'
        WHEN 'SANKC. UROK' THEN 'sanction_interest'
        WHEN 'SIPO' THEN 'household'
        WHEN 'DUCHOD' THEN 'pension'
        WHEN 'UVER' THEN 'loan_paymt'
        ELSE replace(f[8], '"', '')
    END AS category_of_payment,
    f[9] AS bank,
    f[10] AS account
FROM $transaction_line_fields
WHERE regexp_full_match(f[1], '[0-9]{1,18}')
    AND regexp_full_match(f[2], '[0-9]{1,18}')
    AND regexp_full_match(f[3], '[0-9]{6}')
    AND date IS NOT NULL
    AND regexp_full_match(coalesce(f[6], '0'), ' *-?[0-9]+([.][0-9]+)? *')
    AND regexp_full_match(coalesce(f[7], '0'), ' *-?[0-9]+([.][0-9]+)? *')
