SELECT lines.*, accepted.date
FROM $transaction_line_fields AS lines
LEFT JOIN $ingest_transaction_csv AS accepted USING (line_id)
UNION ALL
SELECT lines.*, accepted.date
FROM $loan_line_fields AS lines
LEFT JOIN $ingest_loan_csv AS accepted USING (line_id)
