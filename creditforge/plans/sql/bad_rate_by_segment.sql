SELECT
    feature,
    level,
    count(*) AS n_rows,
    count(DISTINCT loan_id) AS n_loans,
    count(*) FILTER (status IN ('B', 'D')) AS n_bad,
    n_bad / n_rows AS bad_rate
FROM (
    SELECT
        loan_id,
        status,
        unnest(['frequency', 'type_disp', 'type_card', 'gender', 'duration']) AS feature,
        unnest([frequency, type_disp, type_card, gender, duration::VARCHAR]) AS level
    FROM $loan_clients
    WHERE status IN ('A', 'B', 'C', 'D')
)
GROUP BY feature, level
