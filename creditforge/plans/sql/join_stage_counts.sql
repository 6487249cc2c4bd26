SELECT 1 AS stage, count(*) AS n_rows, count(DISTINCT account_id) AS n_accounts, 0 AS n_loans
FROM $account_dispositions
UNION ALL
SELECT 2, count(*), count(DISTINCT account_id), count(DISTINCT loan_id) FROM $rights_with_loans
UNION ALL
SELECT 3, count(*), count(DISTINCT account_id), count(DISTINCT loan_id) FROM $rights_with_clients
UNION ALL
SELECT 4, count(*), count(DISTINCT account_id), count(DISTINCT loan_id) FROM $client_overview
UNION ALL
SELECT 5, count(*), count(DISTINCT account_id), count(DISTINCT loan_id) FROM $loan_clients
