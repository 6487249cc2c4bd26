SELECT
    *,
    tp / nullif(max(tp) OVER (), 0) AS tpr,
    fp / nullif(max(fp) OVER (), 0) AS fpr,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision"
FROM (
    SELECT DISTINCT
        dense_rank() OVER downwards AS point,
        score AS threshold,
        count(*) FILTER (response = 1) OVER downwards AS tp,
        count(*) FILTER (response = 0) OVER downwards AS fp
    FROM $loan_size_scores
    WINDOW downwards AS (ORDER BY score DESC)
    UNION ALL
    SELECT 0, NULL, 0, 0
)
