SELECT
    loan_id,
    min(balance) FILTER (days_before <= 30) AS min1,
    max(balance) FILTER (days_before <= 30) AS max1,
    avg(balance) FILTER (days_before <= 30) AS mean1,
    min(balance) FILTER (days_before <= 60) AS min2,
    max(balance) FILTER (days_before <= 60) AS max2,
    avg(balance) FILTER (days_before <= 60) AS mean2,
    min(balance) FILTER (days_before <= 90) AS min3,
    max(balance) FILTER (days_before <= 90) AS max3,
    avg(balance) FILTER (days_before <= 90) AS mean3,
    min(balance) FILTER (days_before <= 120) AS min4,
    max(balance) FILTER (days_before <= 120) AS max4,
    avg(balance) FILTER (days_before <= 120) AS mean4,
    min(balance) FILTER (days_before <= 150) AS min5,
    max(balance) FILTER (days_before <= 150) AS max5,
    avg(balance) FILTER (days_before <= 150) AS mean5,
    min(balance) FILTER (days_before <= 180) AS min6,
    max(balance) FILTER (days_before <= 180) AS max6,
    avg(balance) FILTER (days_before <= 180) AS mean6
FROM bank_loan
LEFT JOIN $loan_window_transactions USING (loan_id)
GROUP BY loan_id
