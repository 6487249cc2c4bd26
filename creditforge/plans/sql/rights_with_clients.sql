SELECT * RENAME (district_id AS district_id_client)
FROM $rights_with_loans
FULL JOIN $clean_clients USING (client_id)
