SELECT
    source,
    file_name,
    count(*) AS n_lines,
    count(*) FILTER (line_text = header) AS n_header,
    count(*) FILTER (line_text = '') AS n_empty,
    count(date) AS n_accepted,
    n_lines - n_header - n_empty - n_accepted AS n_rejected,
    min(date) AS first_date,
    max(date) AS last_date
FROM $delivered_lines
GROUP BY source, file_name
