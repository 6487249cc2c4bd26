WITH records AS (
    SELECT * FROM $transaction_line_fields
    UNION ALL
    SELECT * FROM $loan_line_fields
), fields AS (
    SELECT
        source,
        line_id,
        unnest(column_names) AS name,
        unnest(f) AS text,
        generate_subscripts(f, 1) AS place
    FROM records
    WHERE f IS NOT NULL
), judged AS (
    SELECT
        *,
        CASE
            WHEN name LIKE '%id' THEN regexp_full_match(text, '[0-9]{1,18}')
            WHEN name = 'date' THEN regexp_full_match(text, '[0-9]{6}')
                AND try_strptime('19' || text, '%Y%m%d') IS NOT NULL
            WHEN name IN ('amount', 'balance', 'duration', 'payments')
                THEN regexp_full_match(text, ' *-?[0-9]+(\.[0-9]+)? *')
        END AS fits
    FROM fields
)
SELECT
    source,
    line_id,
    (max(text) FILTER (fits AND place = 1))::BIGINT AS record_id,
    (max(text) FILTER (fits AND name = 'account_id'))::BIGINT AS account_id,
    strptime('19' || max(text) FILTER (fits AND name = 'date'), '%Y%m%d')::DATE AS date,
    (max(text) FILTER (fits AND name = 'amount'))::DOUBLE AS amount,
    (max(text) FILTER (fits AND name = 'balance'))::DOUBLE AS balance,
    (max(text) FILTER (fits AND name = 'duration'))::DOUBLE AS duration,
    (max(text) FILTER (fits AND name = 'payments'))::DOUBLE AS payments,
    coalesce(
        list(name || '=' || text ORDER BY place) FILTER (text IS NOT NULL AND NOT fits), []
    ) AS misfits
FROM judged
GROUP BY source, line_id
