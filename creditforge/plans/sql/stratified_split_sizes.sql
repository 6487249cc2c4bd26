SELECT *
FROM (
    SELECT
        unnest(['test', 'train']) AS split,
        response,
        unnest([(count(*) + 2) // 4, count(*) - (count(*) + 2) // 4]) AS n_rows
    FROM $borrower_flags
    WHERE response IS NOT NULL
    GROUP BY response
)
WHERE n_rows > 0
