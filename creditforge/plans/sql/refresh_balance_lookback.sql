SELECT
    loan_id,
    min(balance) FILTER (l.date - t.date <= 30) AS min1,
    max(balance) FILTER (l.date - t.date <= 30) AS max1,
    avg(balance) FILTER (l.date - t.date <= 30) AS mean1,
    min(balance) FILTER (l.date - t.date <= 60) AS min2,
    max(balance) FILTER (l.date - t.date <= 60) AS max2,
    avg(balance) FILTER (l.date - t.date <= 60) AS mean2,
    min(balance) FILTER (l.date - t.date <= 90) AS min3,
    max(balance) FILTER (l.date - t.date <= 90) AS max3,
    avg(balance) FILTER (l.date - t.date <= 90) AS mean3,
    min(balance) FILTER (l.date - t.date <= 120) AS min4,
    max(balance) FILTER (l.date - t.date <= 120) AS max4,
    avg(balance) FILTER (l.date - t.date <= 120) AS mean4,
    min(balance) FILTER (l.date - t.date <= 150) AS min5,
    max(balance) FILTER (l.date - t.date <= 150) AS max5,
    avg(balance) FILTER (l.date - t.date <= 150) AS mean5,
    min(balance) FILTER (l.date - t.date <= 180) AS min6,
    max(balance) FILTER (l.date - t.date <= 180) AS max6,
    avg(balance) FILTER (l.date - t.date <= 180) AS mean6,
    loan_id IN (
        SELECT loan_id
        FROM $clean_loans AS l
        JOIN (
            SELECT account_id, date FROM $latest_transaction_lines
            UNION ALL
            SELECT account_id, date FROM $clean_transactions
            WHERE trans_id IN (SELECT trans_id FROM $latest_transaction_lines)
        ) AS t ON t.account_id = l.account_id AND l.date - t.date BETWEEN 0 AND 180
    ) AS affected
FROM $clean_loans AS l
LEFT JOIN $merge_transaction_feed AS t ON t.account_id = l.account_id AND t.date <= l.date
GROUP BY loan_id
