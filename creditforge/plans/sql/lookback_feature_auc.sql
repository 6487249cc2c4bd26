WITH scores AS (
    SELECT
        loan_id,
        unnest(['min', 'max', 'mean']) || horizon AS feature,
        unnest([min_balance, max_balance, exact_mean::DOUBLE]) AS score
    FROM $loan_horizon_balances
    UNION ALL
    SELECT loan_id, unnest(['amount', 'duration', 'payments']), unnest([amount, duration, payments])
    FROM $clean_loans
), ranked AS (
    SELECT
        feature,
        response,
        (rank() OVER (PARTITION BY feature ORDER BY score)
            + count(*) OVER (PARTITION BY feature ORDER BY score)) / 2 AS mid_rank
    FROM scores
    JOIN $labelled_loans USING (loan_id)
    WHERE score IS NOT NULL AND response IS NOT NULL
), features AS (
    SELECT unnest(['min', 'max', 'mean']) || horizon AS feature FROM range(1, 7) AS h (horizon)
    UNION ALL
    SELECT unnest(['amount', 'duration', 'payments'])
)
SELECT
    feature,
    count(*) FILTER (response = 1) AS n_good,
    count(*) FILTER (response = 0) AS n_bad,
    (sum(mid_rank * response) - n_good * (n_good + 1) / 2) / nullif(n_good * n_bad, 0) AS auc
FROM features
LEFT JOIN ranked USING (feature)
GROUP BY feature
