SELECT 'clean_accounts' AS table_name, column_name, n_rows, n_rows - n_present AS n_null
FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM $clean_accounts)
UNPIVOT (n_present FOR column_name IN (COLUMNS(* EXCLUDE n_rows)))
UNION ALL
SELECT 'clean_cards' AS table_name, column_name, n_rows, n_rows - n_present AS n_null
FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM $clean_cards)
UNPIVOT (n_present FOR column_name IN (COLUMNS(* EXCLUDE n_rows)))
UNION ALL
SELECT 'clean_clients' AS table_name, column_name, n_rows, n_rows - n_present AS n_null
FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM $clean_clients)
UNPIVOT (n_present FOR column_name IN (COLUMNS(* EXCLUDE n_rows)))
UNION ALL
SELECT 'clean_dispositions' AS table_name, column_name, n_rows, n_rows - n_present AS n_null
FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM $clean_dispositions)
UNPIVOT (n_present FOR column_name IN (COLUMNS(* EXCLUDE n_rows)))
UNION ALL
SELECT 'clean_districts' AS table_name, column_name, n_rows, n_rows - n_present AS n_null
FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM $clean_districts)
UNPIVOT (n_present FOR column_name IN (COLUMNS(* EXCLUDE n_rows)))
UNION ALL
SELECT 'clean_loans' AS table_name, column_name, n_rows, n_rows - n_present AS n_null
FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM $clean_loans)
UNPIVOT (n_present FOR column_name IN (COLUMNS(* EXCLUDE n_rows)))
UNION ALL
SELECT 'clean_payment_orders' AS table_name, column_name, n_rows, n_rows - n_present AS n_null
FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM $clean_payment_orders)
UNPIVOT (n_present FOR column_name IN (COLUMNS(* EXCLUDE n_rows)))
UNION ALL
SELECT 'clean_transactions' AS table_name, column_name, n_rows, n_rows - n_present AS n_null
FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM $clean_transactions)
UNPIVOT (n_present FOR column_name IN (COLUMNS(* EXCLUDE n_rows)))
