SELECT
    loan_id, disp_id, card_id,
    epoch(date_acct)::BIGINT AS date_acct_,
    epoch(date_loan)::BIGINT AS date_loan_,
    amount, duration, payments,
    epoch(birth_number)::BIGINT AS birth_number_,
    min1, max1, mean1, min2, max2, mean2, min3, max3, mean3,
    min4, max4, mean4, min5, max5, mean5, min6, max6, mean6,
    CASE gender WHEN 'F' THEN 1 WHEN 'M' THEN 0 END AS gen,
    (date_card IS NOT NULL)::INT AS has_card,
    frequency, type_disp,
    CASE WHEN status IN ('A', 'C') THEN 1 WHEN status IN ('B', 'D') THEN 0 END AS response
FROM $loan_clients
JOIN $balance_lookback_six_horizons USING (loan_id)
