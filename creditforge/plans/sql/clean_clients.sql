SELECT
    clnt_identn_nbr AS client_id,
    try_strptime((19000000 + n - if(female, 5000, 0))::VARCHAR, '%Y%m%d')::DATE AS birth_number,
    dstc_id AS district_id,
    CASE female WHEN true THEN 'F' WHEN false THEN 'M' END AS gender
FROM (
    SELECT
        *,
        CASE WHEN regexp_full_match(replace(dob, '"', ''), '[0-9]{1,6}')
            THEN try_cast(replace(dob, '"', '') AS INT) END AS n,
        n // 100 % 100 > 50 AS female
    FROM bank_client
)
