SELECT
    ordr_id AS order_id,
    ac_id AS account_id,
    replace(bnk_code_receipient, '"', '') AS bank_to,
    replace(ac_nbr_receipient, '"', '') AS account_to,
    CASE WHEN NOT isnan(amt) THEN amt END AS amount,
    CASE replace(pymt_characterization, '"', '')
        WHEN 'POJISTNE' THEN 'insurrance_paymt'
        WHEN 'SIPO' THEN 'household_paymt'
        WHEN 'LEASING' THEN 'leasing_paymt'
        WHEN 'UVER' THEN 'loan_paymt'
        ELSE replace(pymt_characterization, '"', '')
    END AS category_of_payment
FROM bank_order
