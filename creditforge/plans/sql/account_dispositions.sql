SELECT account_id, district_id, frequency, date AS date_acct, disp_id, client_id, type AS type_disp
FROM $clean_accounts
FULL JOIN $clean_dispositions USING (account_id)
