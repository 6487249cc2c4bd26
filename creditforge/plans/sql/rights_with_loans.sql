SELECT * RENAME (district_id AS district_id_bank, date AS date_loan)
FROM $account_dispositions
LEFT JOIN $clean_loans USING (account_id)
