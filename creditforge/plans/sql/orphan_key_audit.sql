SELECT *
FROM (
    SELECT 'bank_disposition', 'ac_id', count(*), count(*) - count(child.ac_id),
        count(child.ac_id) FILTER (parent.ac_id IS NULL),
        count(DISTINCT child.ac_id) FILTER (parent.ac_id IS NULL)
    FROM bank_disposition AS child
    LEFT JOIN bank_account AS parent ON child.ac_id = parent.ac_id
    UNION ALL
    SELECT 'bank_loan', 'ac_id', count(*), count(*) - count(child.ac_id),
        count(child.ac_id) FILTER (parent.ac_id IS NULL),
        count(DISTINCT child.ac_id) FILTER (parent.ac_id IS NULL)
    FROM bank_loan AS child
    LEFT JOIN bank_account AS parent ON child.ac_id = parent.ac_id
    UNION ALL
    SELECT 'bank_order', 'ac_id', count(*), count(*) - count(child.ac_id),
        count(child.ac_id) FILTER (parent.ac_id IS NULL),
        count(DISTINCT child.ac_id) FILTER (parent.ac_id IS NULL)
    FROM bank_order AS child
    LEFT JOIN bank_account AS parent ON child.ac_id = parent.ac_id
    UNION ALL
    SELECT 'bank_trans', 'ac_id', count(*), count(*) - count(child.ac_id),
        count(child.ac_id) FILTER (parent.ac_id IS NULL),
        count(DISTINCT child.ac_id) FILTER (parent.ac_id IS NULL)
    FROM bank_trans AS child
    LEFT JOIN bank_account AS parent ON child.ac_id = parent.ac_id
    UNION ALL
    SELECT 'bank_disposition', 'clnt_identn_nbr', count(*), count(*) - count(child.clnt_identn_nbr),
        count(child.clnt_identn_nbr) FILTER (parent.clnt_identn_nbr IS NULL),
        count(DISTINCT child.clnt_identn_nbr) FILTER (parent.clnt_identn_nbr IS NULL)
    FROM bank_disposition AS child
    LEFT JOIN bank_client AS parent ON child.clnt_identn_nbr = parent.clnt_identn_nbr
    UNION ALL
    SELECT 'bank_card', 'card_dspl_id', count(*), count(*) - count(child.card_dspl_id),
        count(child.card_dspl_id) FILTER (parent.dspn_id IS NULL),
        count(DISTINCT child.card_dspl_id) FILTER (parent.dspn_id IS NULL)
    FROM bank_card AS child
    LEFT JOIN bank_disposition AS parent ON child.card_dspl_id = parent.dspn_id
    UNION ALL
    SELECT 'bank_account', 'dstc_id', count(*), count(*) - count(child.dstc_id),
        count(child.dstc_id) FILTER (parent.a1 IS NULL),
        count(DISTINCT child.dstc_id) FILTER (parent.a1 IS NULL)
    FROM bank_account AS child
    LEFT JOIN bank_district AS parent ON child.dstc_id = parent.a1
    UNION ALL
    SELECT 'bank_client', 'dstc_id', count(*), count(*) - count(child.dstc_id),
        count(child.dstc_id) FILTER (parent.a1 IS NULL),
        count(DISTINCT child.dstc_id) FILTER (parent.a1 IS NULL)
    FROM bank_client AS child
    LEFT JOIN bank_district AS parent ON child.dstc_id = parent.a1
) AS counts (table_name, column_name, n_rows, n_null, n_orphan_rows, n_orphan_keys)
