SELECT
    account_id,
    count(balance) AS n_balances,
    min(balance) AS min_balance,
    max(balance) AS max_balance,
    avg(balance) AS mean_balance,
    max(date) AS last_date,
    last(balance ORDER BY date, trans_id) AS last_balance
FROM $known_balances
GROUP BY account_id
