SELECT * RENAME (type AS type_card, issued AS date_card)
FROM $rights_with_clients
FULL JOIN $clean_cards USING (disp_id)
