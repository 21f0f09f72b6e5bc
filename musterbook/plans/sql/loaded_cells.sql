-- Each field of each loaded line, as it was sent and as it is stored.
SELECT
    line_id,
    feed,
    file_name,
    column_name,
    if(fields[position] ^@ '"', replace(fields[position][2:-2], '""', '"'), fields[position]) AS sent,
    CASE
        WHEN NOT is_integer THEN nullif(nullif(sent, '\N'), 'NULL')
        WHEN regexp_full_match(sent, ' *[+-]?\d+ *') THEN try_cast(trim(sent, ' ') AS INT)::VARCHAR
    END AS cell_value
FROM judged_lines
JOIN feed_columns ON table_name = feed
WHERE outcome = 'loaded'
