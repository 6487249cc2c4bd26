WITH held AS (
    SELECT
        loan_id, disp_id, card_id,
        unnest(['frequency', 'type_disp', 'type_card']) AS column_name,
        unnest([frequency, type_disp, type_card]) AS level
    FROM $loan_clients
)
SELECT
    loan_id, disp_id, card_id,
    column_name || '_' || found.level AS dummy,
    if(held.level = found.level, 1, 0) AS value
FROM held
JOIN (SELECT DISTINCT column_name, level FROM held WHERE level IS NOT NULL) AS found
    USING (column_name)
