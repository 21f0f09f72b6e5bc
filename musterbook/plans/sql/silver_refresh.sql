SELECT table_name, count(row) AS record_count
FROM feed_columns
LEFT JOIN silver_rows USING (table_name)
WHERE position = 1
GROUP BY ALL
