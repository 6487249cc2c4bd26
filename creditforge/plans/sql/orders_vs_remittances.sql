SELECT
    coalesce(o.ac_id, r.ac_id) AS account_id,
    coalesce(o.code, r.code) AS code,
    coalesce(o.n, 0) AS n_orders,
    coalesce(o.amount, 0) AS order_amount,
    coalesce(r.n, 0) AS n_remittances,
    coalesce(r.amount, 0) AS remitted_amount
FROM (
    SELECT
        ac_id, replace(pymt_characterization, '"', '') AS code,
        count(*) AS n, sum(amt) FILTER (NOT isnan(amt)) AS amount
    FROM bank_order
    GROUP BY ac_id, code
) AS o
FULL JOIN (
    SELECT
        ac_id, replace(tranaction_characterization, '"', '') AS code,
        count(*) AS n, sum(txn_amt) FILTER (NOT isnan(txn_amt)) AS amount
    FROM bank_trans
    WHERE replace(mode_of_txn, '"', '') = 'PREVOD NA UCET'
    GROUP BY ac_id, code
) AS r ON o.ac_id IS NOT DISTINCT FROM r.ac_id AND o.code IS NOT DISTINCT FROM r.code
