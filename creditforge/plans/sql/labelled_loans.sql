SELECT *, CASE WHEN status IN ('A', 'C') THEN 1 WHEN status IN ('B', 'D') THEN 0 END AS response
FROM $clean_loans
