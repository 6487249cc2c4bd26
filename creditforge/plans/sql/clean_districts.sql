SELECT
    a1 AS district_id, a2 AS district_name, a3 AS region, a4 AS noi, a5 AS noi_less_500,
    a6 AS noi_less_2k, a7 AS noi_less_10k, a8 AS noi_greater_10k, a9 AS noc,
    a10 AS ratio_of_urban_in, a11 AS avg_sal,
    CASE WHEN regexp_full_match(a12, ' *-?[0-9]+([.][0-9]+)? *')
        THEN try_cast(trim(a12) AS DOUBLE) END AS unemployment_rate_95,
    a13 AS unemployment_rate_96, a14 AS num_of_entp_1k_in,
    CASE WHEN regexp_full_match(a15, '[0-9]{1,9}') THEN try_cast(a15 AS INT) END AS nocc_95,
    a16 AS nocc_96
FROM bank_district
