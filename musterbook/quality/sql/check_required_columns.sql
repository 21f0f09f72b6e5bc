SELECT
    table_name,
    column_name,
    count(cell.column_name) AS row_count,
    row_count - count(value) AS null_count,
    count(*) FILTER (trim(value, ' ') = '') AS blank_count,
    null_count = 0 AS passed
FROM feed_columns
LEFT JOIN raw_cells cell USING (table_name, column_name)
WHERE position = 1 OR column_name IN ('dli_number', 'full_name')
GROUP BY table_name, column_name
