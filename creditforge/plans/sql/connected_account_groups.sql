SELECT *
FROM $account_group_ids
JOIN (
    SELECT
        group_id,
        count(DISTINCT account_id) AS n_accounts,
        count(loan_id) AS n_loans,
        count(*) FILTER (status IN ('B', 'D')) AS n_bad_loans,
        coalesce(sum(amount), 0)::BIGINT AS loan_amount
    FROM $account_group_ids
    LEFT JOIN $clean_loans USING (account_id)
    GROUP BY group_id
) USING (group_id)
