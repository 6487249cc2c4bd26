SELECT
    count(*) FILTER (response = 1) AS n_good,
    count(*) FILTER (response = 0) AS n_bad,
    (sum(mid_rank * response) - n_good * (n_good + 1) / 2) / nullif(n_good * n_bad, 0) AS auc
FROM (
    SELECT
        response,
        (rank() OVER (ORDER BY score)
            + count(*) OVER (ORDER BY score)) / 2 AS mid_rank
    FROM $loan_size_scores
)
