SELECT table_name, column_name, replace(raw, '"', '') AS code, count(*) AS n_rows
FROM (
    SELECT 'bank_account', 'frq', frq,
        ['POPLATEK MESICNE', 'POPLATEK TYDNE', 'POPLATEK PO OBRATU']
    FROM bank_account
    UNION ALL
    SELECT 'bank_card', 'card_tp', card_tp,
        ['classic', 'junior', 'gold']
    FROM bank_card
    UNION ALL
    SELECT 'bank_disposition', 'dspn_tp', dspn_tp,
        ['OWNER', 'DISPONENT']
    FROM bank_disposition
    UNION ALL
    SELECT 'bank_loan', 'loan_st', loan_st,
        ['A', 'B', 'C', 'D']
    FROM bank_loan
    UNION ALL
    SELECT 'bank_order', 'pymt_characterization', pymt_characterization,
        ['POJISTNE', 'SIPO', 'LEASING', 'UVER']
    FROM bank_order
    UNION ALL
    SELECT 'bank_trans', 'txn_tp', txn_tp,
        ['PRIJEM', 'VYDAJ']
    FROM bank_trans
    UNION ALL
    SELECT 'bank_trans', 'mode_of_txn', mode_of_txn,
        ['VYBER KARTOU', 'VKLAD', 'PREVOD Z UCTU', 'VYBER', 'PREVOD NA UCET']
    FROM bank_trans
    UNION ALL
    SELECT 'bank_trans', 'tranaction_characterization', tranaction_characterization,
        ['POJISTNE', 'SLUZBY', 'UROK', 'SANKC. UROK', 'SIPO', 'DUCHOD', 'UVER']
    FROM bank_trans
) AS coded (table_name, column_name, raw, listed)
WHERE NOT list_contains(listed, code)
GROUP BY table_name, column_name, code
