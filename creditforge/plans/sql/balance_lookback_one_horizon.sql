SELECT loan_id, disp_id, card_id, account_id, date_loan, min1, max1, mean1
FROM $loan_clients
JOIN $balance_lookback_six_horizons USING (loan_id)
