SELECT
    column_name,
    level,
    count(*) AS n_rows,
    row_number() OVER by_frequency::INT - 1 AS level_index,
    lead(level) OVER by_frequency IS NULL AS dropped
FROM (
    SELECT
        unnest(['frequency', 'type_disp']) AS column_name,
        unnest([frequency, type_disp]) AS level
    FROM $complete_feature_rows
)
GROUP BY column_name, level
WINDOW by_frequency AS (PARTITION BY column_name ORDER BY count(*) DESC, level)
