SELECT
    account_id, frequency, a.date AS date_acct, loan_id, l.date AS date_loan, amount, status,
    (l.date - a.date)::INT AS days_open
FROM $clean_accounts AS a
LEFT JOIN $clean_loans AS l USING (account_id)
