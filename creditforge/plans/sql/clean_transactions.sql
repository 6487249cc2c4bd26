SELECT
    txn_id AS trans_id,
    ac_id AS account_id,
    CASE WHEN txn_dt BETWEEN 0 AND 999999
        THEN try_strptime((txn_dt::BIGINT + 19000000)::VARCHAR, '%Y%m%d')::DATE END AS date,
    CASE replace(txn_tp, '"', '')
        WHEN 'PRIJEM' THEN 'credit'
        WHEN 'VYDAJ' THEN 'withdrawal'
        ELSE replace(txn_tp, '"', '')
    END AS type,
    CASE replace(mode_of_txn, '"', '')
        WHEN 'VYBER KARTOU' THEN 'creditcard_wd'
        WHEN 'VKLAD' THEN 'credit_in_cash'
        WHEN 'PREVOD Z UCTU' THEN 'coll_from_bank'
        WHEN 'VYBER' THEN 'cash_wd'
        WHEN 'PREVOD NA UCET' THEN 'remi_to_bank'
        ELSE replace(mode_of_txn, '"', '')
    END AS operation,
    CASE WHEN NOT isnan(txn_amt) THEN txn_amt END AS amount,
    CASE WHEN regexp_full_match(txn_bal, ' *-?[0-9]+([.][0-9]+)? *')
        THEN try_cast(trim(txn_bal) AS DOUBLE) END AS balance,
    CASE replace(tranaction_characterization, '"', '')
        WHEN 'POJISTNE' THEN 'insurrance_paymt'
        WHEN 'SLUZBY' THEN 'paymt_for_stmt'
        WHEN 'UROK' THEN 'interest_credited'
        WHEN 'SANKC. UROK' THEN 'sanction_interest'
        WHEN 'SIPO' THEN 'household'
        WHEN 'DUCHOD' THEN 'pension'
        WHEN 'UVER' THEN 'loan_paymt'
        ELSE replace(tranaction_characterization, '"', '')
    END AS category_of_payment,
    partner_bnk AS bank,
    partner_bnk_ac_nbr AS account
FROM bank_trans
