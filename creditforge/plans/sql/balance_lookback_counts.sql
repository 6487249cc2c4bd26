SELECT
    loan_id,
    count(balance) FILTER (days_before <= 30) AS n1,
    count(balance) FILTER (days_before <= 60) AS n2,
    count(balance) FILTER (days_before <= 90) AS n3,
    count(balance) FILTER (days_before <= 120) AS n4,
    count(balance) FILTER (days_before <= 150) AS n5,
    count(balance) FILTER (days_before <= 180) AS n6
FROM bank_loan
LEFT JOIN $loan_window_transactions USING (loan_id)
GROUP BY loan_id
