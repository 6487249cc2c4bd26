SELECT
    loan_id,
    horizon,
    count(balance) AS n_balances,
    min(balance) AS min_balance,
    max(balance) AS max_balance,
    avg(balance) AS mean_balance,
    -- The mean cut off after twelve decimals, in integers, so that equal means compare equal.
    sum((try_cast(balance::VARCHAR AS DECIMAL(24, 9)) * 1000000000000)::HUGEINT)
        // count(balance) AS exact_mean
FROM $loan_horizons AS l
LEFT JOIN $known_balances AS t
    ON t.account_id = l.account_id AND l.date - t.date BETWEEN 0 AND 30 * horizon
GROUP BY loan_id, horizon
