SELECT * FROM $warehouse_feature_table WHERE COLUMNS(* EXCLUDE card_id) IS NOT NULL
