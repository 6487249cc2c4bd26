WITH encoded AS (
    SELECT *, [(place = level_index)::DOUBLE FOR place IN range(n_levels - 1)] AS indicators
    FROM (SELECT *, count(*) OVER (PARTITION BY column_name) AS n_levels FROM $formula_level_index)
)
SELECT
    loan_id, disp_id, card_id,
    [
        date_acct_, date_loan_, amount, duration, payments, birth_number_,
        min1, max1, mean1, min2, max2, mean2, min3, max3, mean3,
        min4, max4, mean4, min5, max5, mean5, min6, max6, mean6,
        gen, has_card
    ]::DOUBLE[] || f.indicators || t.indicators AS features,
    response::DOUBLE AS label
FROM $complete_feature_rows
JOIN encoded AS f ON f.column_name = 'frequency' AND f.level = frequency
JOIN encoded AS t ON t.column_name = 'type_disp' AND t.level = type_disp
