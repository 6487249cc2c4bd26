SELECT
    loan_id,
    horizon,
    count(*) FILTER (kind = 'PRIJEM') AS n_credits,
    coalesce(sum(txn_amt) FILTER (kind = 'PRIJEM' AND NOT isnan(txn_amt)), 0) AS credit_amount,
    count(*) FILTER (kind = 'VYDAJ') AS n_withdrawals,
    coalesce(sum(txn_amt) FILTER (kind = 'VYDAJ' AND NOT isnan(txn_amt)), 0) AS withdrawal_amount,
    count(*) FILTER (purpose = 'SANKC. UROK') AS n_sanctions
FROM $loan_horizons AS l
LEFT JOIN (
    SELECT
        ac_id,
        txn_amt,
        CASE WHEN txn_dt BETWEEN 0 AND 999999
            THEN try_strptime((txn_dt::BIGINT + 19000000)::VARCHAR, '%Y%m%d')::DATE END AS date,
        replace(txn_tp, '"', '') AS kind,
        replace(tranaction_characterization, '"', '') AS purpose
    FROM bank_trans
) AS t ON t.ac_id = l.account_id AND l.date - t.date BETWEEN 0 AND 30 * horizon
GROUP BY loan_id, horizon
