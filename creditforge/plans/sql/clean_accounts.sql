SELECT
    ac_id AS account_id,
    dstc_id AS district_id,
    CASE replace(frq, '"', '')
        WHEN 'POPLATEK MESICNE' THEN 'monthly_issuance'
        WHEN 'POPLATEK TYDNE' THEN 'weekly_issuance'
        WHEN 'POPLATEK PO OBRATU' THEN 'issuance_after_transaction'
        ELSE replace(frq, '"', '')
    END AS frequency,
    CASE WHEN ac_opn_dt BETWEEN 0 AND 999999
        THEN try_strptime((ac_opn_dt::BIGINT + 19000000)::VARCHAR, '%Y%m%d')::DATE END AS date
FROM bank_account
