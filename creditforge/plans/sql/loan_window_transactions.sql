SELECT
    loan_id, account_id, trans_id, l.date AS date_loan, t.date,
    (l.date - t.date)::INT AS days_before,
    greatest((days_before + 29) // 30, 1) AS first_horizon,
    balance
FROM $clean_loans AS l
JOIN $clean_transactions AS t USING (account_id)
WHERE l.date - t.date BETWEEN 0 AND 180
