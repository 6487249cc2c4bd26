SELECT
    chained.*,
    chained.type IS DISTINCT FROM whole.type
        OR chained.operation IS DISTINCT FROM whole.operation
        OR chained.category_of_payment IS DISTINCT FROM whole.category_of_payment AS differs
FROM (
    SELECT
        txn_id AS trans_id,
        replace(replace(
            replace(txn_tp, '"', ''),
            'PRIJEM', 'credit'),
            'VYDAJ', 'withdrawal') AS type,
        replace(replace(replace(replace(replace(
            replace(mode_of_txn, '"', ''),
            'VYBER KARTOU', 'creditcard_wd'),
            'VKLAD', 'credit_in_cash'),
            'PREVOD Z UCTU', 'coll_from_bank'),
            'VYBER', 'cash_wd'),
            'PREVOD NA UCET', 'remi_to_bank') AS operation,
        replace(replace(replace(replace(replace(replace(replace(
            replace(tranaction_characterization, '"', ''),
            'POJISTNE', 'insurrance_paymt'),
            'SLUZBY', 'paymt_for_stmt'),
            'UROK', 'interest_credited'),
            'SANKC. UROK', 'sanction_interest'),
            'SIPO', 'household'),
            'DUCHOD', 'pension'),
            'UVER', 'loan_paymt') AS category_of_payment
    FROM bank_trans
) AS chained
JOIN (SELECT DISTINCT * FROM $clean_transactions) AS whole USING (trans_id)
