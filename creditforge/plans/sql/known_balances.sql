SELECT trans_id, account_id, date, balance
FROM $clean_transactions
WHERE account_id IS NOT NULL AND date IS NOT NULL AND balance IS NOT NULL
