SELECT
    loan_id, disp_id, card_id,
    epoch(date_acct)::BIGINT AS date_acct,
    epoch(date_loan)::BIGINT AS date_loan,
    amount, duration, payments,
    epoch(birth_number)::BIGINT AS birth_number,
    CASE gender WHEN 'F' THEN 1 WHEN 'M' THEN 0 END AS gender,
    min1, max1, mean1, min2, max2, mean2, min3, max3, mean3,
    min4, max4, mean4, min5, max5, mean5, min6, max6, mean6,
    (date_card IS NOT NULL)::INT AS has_card,
    if(frequency = 'issuance_after_transaction', 1, 0) AS frequency_issuance_after_transaction,
    if(frequency = 'monthly_issuance', 1, 0) AS frequency_monthly_issuance,
    if(frequency = 'weekly_issuance', 1, 0) AS frequency_weekly_issuance,
    if(type_disp = 'disponent', 1, 0) AS type_disp_disponent,
    if(type_disp = 'owner', 1, 0) AS type_disp_owner,
    if(type_card = 'classic', 1, 0) AS type_card_classic,
    if(type_card = 'gold', 1, 0) AS type_card_gold,
    if(type_card = 'junior', 1, 0) AS type_card_junior,
    CASE WHEN status IN ('A', 'C') THEN 1 WHEN status IN ('B', 'D') THEN 0 END AS response
FROM $loan_clients
JOIN $balance_lookback_six_horizons USING (loan_id)
