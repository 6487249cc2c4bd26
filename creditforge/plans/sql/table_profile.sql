SELECT table_name, n_rows, n_columns, column_names, n_distinct_ids
FROM (
    SELECT 'bank_account', count(*), count(DISTINCT ac_id) FROM bank_account
    UNION ALL SELECT 'bank_card', count(*), count(DISTINCT card_id) FROM bank_card
    UNION ALL SELECT 'bank_client', count(*), count(DISTINCT clnt_identn_nbr) FROM bank_client
    UNION ALL SELECT 'bank_disposition', count(*), count(DISTINCT dspn_id) FROM bank_disposition
    UNION ALL SELECT 'bank_district', count(*), count(DISTINCT a1) FROM bank_district
    UNION ALL SELECT 'bank_loan', count(*), count(DISTINCT loan_id) FROM bank_loan
    UNION ALL SELECT 'bank_order', count(*), count(DISTINCT ordr_id) FROM bank_order
    UNION ALL SELECT 'bank_trans', count(*), count(DISTINCT txn_id) FROM bank_trans
) AS sizes (table_name, n_rows, n_distinct_ids)
JOIN (
    SELECT
        table_name,
        count(*)::INT AS n_columns,
        string_agg(column_name, ',' ORDER BY ordinal_position) AS column_names
    FROM information_schema.columns
    GROUP BY table_name
) USING (table_name)
