WITH keyed AS (
    SELECT
        table_name,
        count(*) AS holders,
        holders > 1 OR (table_name, row_key) IN (SELECT (table_name, row_key) FROM check_column_widths) AS violates
    FROM silver_rows
    GROUP BY table_name, row_key
)
SELECT
    table_name,
    record_count AS candidate_rows,
    coalesce(sum(holders) FILTER (violates), 0)::BIGINT AS violating_rows,
    violating_rows = 0 AS published,
    if(published, record_count, 0) AS visible_rows
FROM silver_refresh
LEFT JOIN keyed USING (table_name)
GROUP BY table_name, record_count
