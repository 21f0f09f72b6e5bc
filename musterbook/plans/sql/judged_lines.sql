-- Every delivered line with its fields, still quoted, and what the load does with it.
WITH widths AS (
    SELECT table_name AS feed, count(*) AS width FROM feed_columns GROUP BY ALL
)
SELECT
    line.*,
    if(ends_with(line_text, chr(13)), line_text[:-2], line_text) AS text,
    regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields,
    CASE
        WHEN line_no = 1 THEN 'header'
        WHEN text = '' THEN 'blank'
        WHEN len(fields) = width AND array_to_string(fields, ',') = text THEN 'loaded'
        ELSE 'rejected'
    END AS outcome
FROM feed_lines line
LEFT JOIN widths USING (feed)
