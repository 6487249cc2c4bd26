SELECT
    loan_id,
    ac_id AS account_id,
    CASE WHEN loan_dt BETWEEN 0 AND 999999
        THEN try_strptime((loan_dt::BIGINT + 19000000)::VARCHAR, '%Y%m%d')::DATE END AS date,
    loan_amt AS amount,
    loan_drtn AS duration,
    mo_pymt::DOUBLE AS payments,
    replace(loan_st, '"', '') AS status
FROM bank_loan
