SELECT
    column_name,
    n_rows,
    n_rows - n_present AS n_missing,
    (SELECT count(*) FROM $complete_feature_rows) AS n_complete_rows
FROM (
    SELECT count(*) AS n_rows, count(COLUMNS(* EXCLUDE (loan_id, disp_id, card_id)))
    FROM $warehouse_feature_table
)
UNPIVOT (n_present FOR column_name IN (COLUMNS(* EXCLUDE n_rows)))
