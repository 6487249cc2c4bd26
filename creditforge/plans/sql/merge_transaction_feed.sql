SELECT DISTINCT *, 'kept' AS outcome, NULL::BIGINT AS line_id
FROM $clean_transactions
WHERE trans_id NOT IN (SELECT trans_id FROM $latest_transaction_lines)
UNION ALL
SELECT
    * EXCLUDE (line_id),
    if(trans_id IN (SELECT txn_id FROM bank_trans), 'updated', 'inserted'),
    line_id
FROM $latest_transaction_lines
