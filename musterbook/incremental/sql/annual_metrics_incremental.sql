WITH versions AS (
    SELECT
        is_merged,
        dli_number,
        year(parade_date)::INT AS year,
        count(DISTINCT parade_date) AS days,
        count(*) FILTER (attendance_status = 'Present') AS present,
        {
            total_parades: days::INT,
            present_count: present::INT,
            absent_count: (count(*) - present)::INT,
            attendance_percentage: try_cast((20000 * present + days) // (2 * days) * 0.01 AS DECIMAL(5, 2))
        } AS figures
    FROM (SELECT false AS is_merged, * FROM silver_attendance UNION ALL SELECT true, * FROM merged_attendance)
    SEMI JOIN silver_registration USING (dli_number)
    GROUP BY is_merged, dli_number, year
), paired AS (
    SELECT
        dli_number,
        year,
        any_value(figures) FILTER (NOT is_merged) AS was,
        any_value(figures) FILTER (is_merged) AS now
    FROM versions
    GROUP BY ALL
)
SELECT
    dli_number,
    year,
    CASE WHEN was IS NULL THEN 'inserted' WHEN now IS NULL THEN 'deleted' ELSE 'updated' END AS merge_action,
    now.*,
    was.attendance_percentage AS old_percentage
FROM paired
WHERE was IS DISTINCT FROM now
