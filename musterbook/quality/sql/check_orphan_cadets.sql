WITH needs AS (
    SELECT table_name AS child_table, unnest(['registration', 'ncc_unit']) AS parent_table, cadet AS dli_number
    FROM raw_rows
    WHERE cadet IS NOT NULL
)
SELECT *, count(*) AS child_rows
FROM needs
ANTI JOIN raw_rows ON table_name = parent_table AND cadet = dli_number
GROUP BY ALL
