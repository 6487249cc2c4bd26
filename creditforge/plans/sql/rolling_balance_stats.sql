SELECT
    account_id,
    days.date,
    min(balance) FILTER (days.date - t.date <= 30) AS min1,
    max(balance) FILTER (days.date - t.date <= 30) AS max1,
    avg(balance) FILTER (days.date - t.date <= 30) AS mean1,
    min(balance) FILTER (days.date - t.date <= 60) AS min2,
    max(balance) FILTER (days.date - t.date <= 60) AS max2,
    avg(balance) FILTER (days.date - t.date <= 60) AS mean2,
    min(balance) FILTER (days.date - t.date <= 90) AS min3,
    max(balance) FILTER (days.date - t.date <= 90) AS max3,
    avg(balance) FILTER (days.date - t.date <= 90) AS mean3,
    min(balance) FILTER (days.date - t.date <= 120) AS min4,
    max(balance) FILTER (days.date - t.date <= 120) AS max4,
    avg(balance) FILTER (days.date - t.date <= 120) AS mean4,
    min(balance) FILTER (days.date - t.date <= 150) AS min5,
    max(balance) FILTER (days.date - t.date <= 150) AS max5,
    avg(balance) FILTER (days.date - t.date <= 150) AS mean5,
    min(balance) FILTER (days.date - t.date <= 180) AS min6,
    max(balance) FILTER (days.date - t.date <= 180) AS max6,
    avg(balance) FILTER (days.date - t.date <= 180) AS mean6
FROM (SELECT DISTINCT account_id, date FROM $known_balances) AS days
JOIN $known_balances AS t USING (account_id)
WHERE days.date - t.date BETWEEN 0 AND 180
GROUP BY account_id, days.date
