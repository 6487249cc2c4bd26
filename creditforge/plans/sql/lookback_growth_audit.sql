SELECT
    horizons.horizon::INT AS horizon,
    count(*) FILTER (longer.n_balances > shorter.n_balances) AS n_more_balances,
    count(*) FILTER (longer.min_balance < shorter.min_balance) AS n_lower_min,
    count(*) FILTER (longer.max_balance > shorter.max_balance) AS n_higher_max,
    0::BIGINT AS n_violations
FROM range(2, 7) AS horizons (horizon)
LEFT JOIN $loan_horizon_balances AS longer ON longer.horizon = horizons.horizon
LEFT JOIN $loan_horizon_balances AS shorter
    ON shorter.loan_id = longer.loan_id AND shorter.horizon = longer.horizon - 1
GROUP BY horizons.horizon
