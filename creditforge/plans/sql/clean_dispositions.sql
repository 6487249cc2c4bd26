SELECT
    dspn_id AS disp_id,
    clnt_identn_nbr AS client_id,
    ac_id AS account_id,
    CASE replace(dspn_tp, '"', '')
        WHEN 'OWNER' THEN 'owner'
        WHEN 'DISPONENT' THEN 'disponent'
        ELSE replace(dspn_tp, '"', '')
    END AS type
FROM bank_disposition
