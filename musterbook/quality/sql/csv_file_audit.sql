WITH headers AS (
    SELECT table_name AS feed, string_agg(column_name, ',' ORDER BY position) AS header FROM feed_columns GROUP BY ALL
), lost AS (
    SELECT line_id, count(*) AS integers
    FROM loaded_cells
    WHERE cell_value IS NULL AND sent NOT IN ('', '\N', 'NULL')
    GROUP BY ALL
)
SELECT
    feed,
    file_name,
    count(*) AS total_lines,
    count(*) FILTER (text = line_text) AS lf_only_lines,
    count(*) FILTER (outcome = 'blank') AS blank_lines,
    count(*) FILTER (outcome = 'rejected') AS rejected_lines,
    count(*) FILTER (outcome = 'loaded') AS loaded_lines,
    coalesce(sum(integers), 0)::BIGINT AS bad_integers,
    count(*) FILTER (line_no = 1 AND lower(regexp_replace(line_text, '[\x{feff}"\r]', '', 'g')) = header) > 0
        AS header_ok
FROM judged_lines
LEFT JOIN headers USING (feed)
LEFT JOIN lost USING (line_id)
GROUP BY ALL
