SELECT
    table_name,
    column_name,
    count(cell.column_name) AS row_count,
    row_count - count(value) AS null_count,
    count(*) FILTER (value = '') AS empty_count,
    count(*) FILTER (value LIKE ' %' OR value LIKE '% ') AS padded_count,
    count(*) FILTER (regexp_matches(value, '[\x00-\x1f]')) AS control_count,
    count(*) FILTER (regexp_matches(value, '[^\x00-\x7f]')) AS non_ascii_count,
    count(DISTINCT value) AS distinct_count,
    max(length(value))::INT AS max_length
FROM feed_columns
LEFT JOIN raw_cells cell USING (table_name, column_name)
GROUP BY table_name, column_name
