SELECT
    response,
    count(*) AS n_rows,
    count(DISTINCT loan_id) AS n_loans,
    count(*) / (SELECT count(*) FROM $borrower_flags) AS share
FROM $borrower_flags
GROUP BY response
