SELECT
    status,
    count(*) AS n_loans,
    row_number() OVER (ORDER BY count(*) DESC, status NULLS LAST)::INT AS position
FROM $clean_loans
GROUP BY status
