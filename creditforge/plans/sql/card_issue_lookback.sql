SELECT
    card_id,
    horizon,
    count(balance) AS n_balances,
    min(balance) AS min_balance,
    max(balance) AS max_balance,
    avg(balance) AS mean_balance
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS horizon FROM $clean_cards) AS c
LEFT JOIN $clean_dispositions AS d USING (disp_id)
LEFT JOIN $known_balances AS t
    ON t.account_id = d.account_id
    AND epoch(c.issued) - epoch(t.date) BETWEEN 0 AND 30 * horizon * 86400
GROUP BY card_id, horizon
