SELECT
    gender,
    (year(birth_number) // 10 * 10)::INT AS birth_decade,
    count(*) AS n_clients,
    0::BIGINT AS n_disagreements
FROM $clean_clients
GROUP BY gender, birth_decade
