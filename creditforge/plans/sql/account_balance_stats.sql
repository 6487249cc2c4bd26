SELECT
    account_id,
    count(*) AS n_rows,
    count(balance) AS n_balances,
    min(balance) AS min_balance,
    max(balance) AS max_balance,
    avg(balance) AS mean_balance
FROM $clean_transactions
GROUP BY account_id
