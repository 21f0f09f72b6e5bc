WITH repeated AS (
    SELECT
        table_name,
        column_name,
        key_value,
        count(DISTINCT [value]) AS forms,
        count(DISTINCT [lower(trim(value, ' '))]) AS meanings
    FROM raw_cells
    SEMI JOIN check_unique_keys USING (table_name, key_value)
    GROUP BY ALL
)
SELECT
    table_name,
    column_name,
    count(key_value) AS repeated_keys,
    count(*) FILTER (forms > 1) AS conflicting_keys,
    count(*) FILTER (meanings > 1) AS material_keys
FROM feed_columns
LEFT JOIN repeated USING (table_name, column_name)
WHERE position > 1
GROUP BY ALL
