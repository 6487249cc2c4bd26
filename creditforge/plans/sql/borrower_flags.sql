SELECT
    loan_id, disp_id, card_id,
    CASE WHEN status IN ('A', 'C') THEN 1 WHEN status IN ('B', 'D') THEN 0 END AS response,
    CASE gender WHEN 'F' THEN 1 WHEN 'M' THEN 0 END AS gen,
    (date_card IS NOT NULL)::INT AS has_card
FROM $loan_clients
