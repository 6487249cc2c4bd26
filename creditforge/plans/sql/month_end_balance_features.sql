SELECT
    account_id,
    month_end,
    min(balance) FILTER (month_end - date <= 30) AS min1,
    max(balance) FILTER (month_end - date <= 30) AS max1,
    avg(balance) FILTER (month_end - date <= 30) AS mean1,
    min(balance) FILTER (month_end - date <= 60) AS min2,
    max(balance) FILTER (month_end - date <= 60) AS max2,
    avg(balance) FILTER (month_end - date <= 60) AS mean2,
    min(balance) FILTER (month_end - date <= 90) AS min3,
    max(balance) FILTER (month_end - date <= 90) AS max3,
    avg(balance) FILTER (month_end - date <= 90) AS mean3,
    min(balance) FILTER (month_end - date <= 120) AS min4,
    max(balance) FILTER (month_end - date <= 120) AS max4,
    avg(balance) FILTER (month_end - date <= 120) AS mean4,
    min(balance) FILTER (month_end - date <= 150) AS min5,
    max(balance) FILTER (month_end - date <= 150) AS max5,
    avg(balance) FILTER (month_end - date <= 150) AS mean5,
    min(balance) FILTER (month_end - date <= 180) AS min6,
    max(balance) FILTER (month_end - date <= 180) AS max6,
    avg(balance) FILTER (month_end - date <= 180) AS mean6
FROM (
    SELECT *, last_day(date + to_months(unnest([0, 1, 2, 3, 4, 5, 6]))) AS month_end
    FROM $known_balances
)
WHERE month_end - date <= 180 AND month_end <= (SELECT last_day(max(date)) FROM $known_balances)
GROUP BY account_id, month_end
