-- Every value of every feed, as text.
SELECT table_name, column_name, key_value, cadet, row ->> column_name AS value
FROM raw_rows
JOIN feed_columns USING (table_name)
