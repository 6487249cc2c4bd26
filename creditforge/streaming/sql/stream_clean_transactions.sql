SELECT DISTINCT * FROM $clean_transactions
