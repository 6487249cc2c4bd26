SELECT * EXCLUDE (exact_mean) FROM $loan_horizon_balances WHERE n_balances > 0
