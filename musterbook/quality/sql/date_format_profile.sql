SELECT
    table_name,
    column_name,
    regexp_replace(regexp_replace(value, '\d', '9', 'g'), '[A-Za-z]', 'A', 'g') AS shape,
    count(*) AS row_count,
    count(day) AS parsed_count,
    min(day) AS min_date,
    max(day) AS max_date
FROM raw_cells
LEFT JOIN parsed_dates ON text = value
WHERE column_name IN ('date_of_birth', 'joining_date', 'parade_date', 'assigned_date')
GROUP BY ALL
