SELECT
    row_number() OVER (ORDER BY amount DESC, loan_id)::INT AS position,
    loan_id, account_id, amount, status, min6
FROM $clean_loans
JOIN $balance_lookback_six_horizons USING (loan_id)
WHERE status IN ('C', 'D') AND amount IS NOT NULL AND min6 < 0
QUALIFY position <= 20
