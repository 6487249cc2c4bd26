SELECT
    merged.*,
    CASE WHEN merged.status IN ('A', 'C') THEN 1 WHEN merged.status IN ('B', 'D') THEN 0 END
        AS response,
    earlier.response AS previous_response
FROM (
    SELECT *, 'kept' AS outcome
    FROM $clean_loans
    WHERE loan_id NOT IN (SELECT loan_id FROM $ingest_loan_csv)
    UNION ALL
    SELECT
        * EXCLUDE (line_id),
        if(loan_id IN (SELECT loan_id FROM bank_loan), 'updated', 'inserted')
    FROM $ingest_loan_csv
    QUALIFY line_id = max(line_id) OVER (PARTITION BY loan_id)
) AS merged
LEFT JOIN $labelled_loans AS earlier USING (loan_id)
