WITH judged AS (
    SELECT response, min6 AS score, date >= DATE '1998-01-01' AS in_test
    FROM $labelled_loans
    JOIN $balance_lookback_six_horizons USING (loan_id)
    WHERE response IS NOT NULL AND min6 IS NOT NULL
), ranked AS (
    SELECT
        *,
        (rank() OVER (PARTITION BY in_test ORDER BY score)
            + count(*) OVER (PARTITION BY in_test ORDER BY score)) / 2 AS mid_rank
    FROM judged
), areas AS (
    SELECT
        in_test,
        count(*) FILTER (response = 1) AS n_good,
        count(*) FILTER (response = 0) AS n_bad,
        (sum(mid_rank * response) - n_good * (n_good + 1) / 2) / nullif(n_good * n_bad, 0) AS auc
    FROM ranked
    GROUP BY in_test
)
SELECT
    'recall' AS metric,
    coalesce(avg(1) FILTER (in_test), 0) AS baseline,
    coalesce(avg((score >= 0)::INT) FILTER (in_test), 0) AS test,
    coalesce(avg((score >= 0)::INT) FILTER (NOT in_test), 0) AS train
FROM judged
WHERE response = 1
UNION ALL
SELECT
    'precision',
    coalesce(avg(response) FILTER (in_test), 0),
    coalesce(avg(response) FILTER (in_test AND score >= 0), 0),
    coalesce(avg(response) FILTER (NOT in_test AND score >= 0), 0)
FROM judged
UNION ALL
SELECT 'roc', 0.5, max(auc) FILTER (in_test), max(auc) FILTER (NOT in_test)
FROM areas
