SELECT
    table_name,
    key_value,
    count(*) AS row_count,
    count(DISTINCT row) AS distinct_rows,
    count(DISTINCT raw_key) AS key_spellings
FROM raw_rows
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
