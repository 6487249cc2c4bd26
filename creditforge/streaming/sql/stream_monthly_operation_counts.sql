SELECT
    date_trunc('month', date)::DATE AS month,
    operation,
    count(*) AS n_rows,
    coalesce(sum(amount), 0) AS total_amount,
    count(*) FILTER (balance < 0) AS n_overdrawn,
    count(*) - count(balance) AS n_no_balance
FROM $clean_transactions
GROUP BY month, operation
