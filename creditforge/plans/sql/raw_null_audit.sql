SELECT 'bank_account' AS table_name, column_name, n_rows, n_rows - n_present AS n_missing
FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM bank_account)
UNPIVOT (n_present FOR column_name IN (COLUMNS(* EXCLUDE n_rows)))
UNION ALL
SELECT 'bank_card' AS table_name, column_name, n_rows, n_rows - n_present AS n_missing
FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM bank_card)
UNPIVOT (n_present FOR column_name IN (COLUMNS(* EXCLUDE n_rows)))
UNION ALL
SELECT 'bank_client' AS table_name, column_name, n_rows, n_rows - n_present AS n_missing
FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM bank_client)
UNPIVOT (n_present FOR column_name IN (COLUMNS(* EXCLUDE n_rows)))
UNION ALL
SELECT 'bank_disposition' AS table_name, column_name, n_rows, n_rows - n_present AS n_missing
FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM bank_disposition)
UNPIVOT (n_present FOR column_name IN (COLUMNS(* EXCLUDE n_rows)))
UNION ALL
SELECT 'bank_district' AS table_name, column_name, n_rows, n_rows - n_present AS n_missing
FROM (
    SELECT count(*) AS n_rows, count(COLUMNS(*))
    FROM (
        SELECT * REPLACE (if(isnan(a10), NULL, a10) AS a10, if(isnan(a13), NULL, a13) AS a13)
        FROM bank_district
    )
)
UNPIVOT (n_present FOR column_name IN (COLUMNS(* EXCLUDE n_rows)))
UNION ALL
SELECT 'bank_loan' AS table_name, column_name, n_rows, n_rows - n_present AS n_missing
FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM bank_loan)
UNPIVOT (n_present FOR column_name IN (COLUMNS(* EXCLUDE n_rows)))
UNION ALL
SELECT 'bank_order' AS table_name, column_name, n_rows, n_rows - n_present AS n_missing
FROM (
    SELECT count(*) AS n_rows, count(COLUMNS(*))
    FROM (SELECT * REPLACE (if(isnan(amt), NULL, amt) AS amt) FROM bank_order)
)
UNPIVOT (n_present FOR column_name IN (COLUMNS(* EXCLUDE n_rows)))
UNION ALL
SELECT 'bank_trans' AS table_name, column_name, n_rows, n_rows - n_present AS n_missing
FROM (
    SELECT count(*) AS n_rows, count(COLUMNS(*))
    FROM (SELECT * REPLACE (if(isnan(txn_amt), NULL, txn_amt) AS txn_amt) FROM bank_trans)
)
UNPIVOT (n_present FOR column_name IN (COLUMNS(* EXCLUDE n_rows)))
