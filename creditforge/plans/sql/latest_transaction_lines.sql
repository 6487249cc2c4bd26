SELECT *
FROM $ingest_transaction_csv
QUALIFY line_id = max(line_id) OVER (PARTITION BY trans_id)
