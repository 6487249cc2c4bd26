SELECT * FROM $client_overview WHERE loan_id IS NOT NULL
