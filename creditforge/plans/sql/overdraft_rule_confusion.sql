SELECT
    cells.*,
    count(loan_id) AS n_loans,
    n_loans / nullif(sum(n_loans) OVER (PARTITION BY horizon, label), 0) AS share
FROM (
    SELECT
        (cell // 4 + 1)::INT AS horizon,
        (cell // 2 % 2)::INT AS label,
        (cell % 2)::INT AS prediction
    FROM range(24) AS numbers (cell)
) AS cells
LEFT JOIN (
    SELECT loan_id, horizon, response AS label, (min_balance >= 0)::INT AS prediction
    FROM $loan_horizon_balances
    JOIN $labelled_loans USING (loan_id)
) USING (horizon, label, prediction)
GROUP BY horizon, label, prediction
