SELECT
    table_name,
    column_name,
    n_rows - n_present AS n_null,
    n_valid,
    n_present - n_valid AS n_invalid
FROM (
    SELECT 'bank_account', 'ac_opn_dt', count(*), count(ac_opn_dt),
        (SELECT count(date) FROM $clean_accounts)
    FROM bank_account
    UNION ALL
    SELECT 'bank_card', 'card_issu_dt', count(*), count(card_issu_dt),
        (SELECT count(issued) FROM $clean_cards)
    FROM bank_card
    UNION ALL
    SELECT 'bank_client', 'dob', count(*), count(dob),
        (SELECT count(birth_number) FROM $clean_clients)
    FROM bank_client
    UNION ALL
    SELECT 'bank_district', 'a12', count(*), count(a12),
        (SELECT count(unemployment_rate_95) FROM $clean_districts)
    FROM bank_district
    UNION ALL
    SELECT 'bank_district', 'a15', count(*), count(a15),
        (SELECT count(nocc_95) FROM $clean_districts)
    FROM bank_district
    UNION ALL
    SELECT 'bank_loan', 'loan_dt', count(*), count(loan_dt),
        (SELECT count(date) FROM $clean_loans)
    FROM bank_loan
    UNION ALL
    SELECT 'bank_trans', 'txn_dt', count(*), count(txn_dt),
        (SELECT count(date) FROM $clean_transactions)
    FROM bank_trans
    UNION ALL
    SELECT 'bank_trans', 'txn_bal', count(*), count(txn_bal),
        (SELECT count(balance) FROM $clean_transactions)
    FROM bank_trans
) AS counts (table_name, column_name, n_rows, n_present, n_valid)
