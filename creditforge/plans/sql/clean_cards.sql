SELECT
    card_id,
    card_dspl_id AS disp_id,
    replace(card_tp, '"', '') AS type,
    CASE WHEN regexp_full_match(card_issu_dt, '[0-9]{6}( ([01][0-9]|2[0-3])(:[0-5][0-9]){2})?')
        THEN try_strptime('19' || card_issu_dt, ['%Y%m%d %H:%M:%S', '%Y%m%d']) END AS issued
FROM bank_card
