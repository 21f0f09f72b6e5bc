WITH days AS (
    SELECT
        dli_number,
        parade_date,
        bool_and(attendance_status = 'Absent') AS missed,
        bool_or(excused = 'Yes') AS had_excuse,
        row_number() OVER (PARTITION BY dli_number ORDER BY parade_date DESC) AS from_end
    FROM silver_attendance
    GROUP BY dli_number, parade_date
), missed_days AS (
    SELECT *, from_end + row_number() OVER (PARTITION BY dli_number ORDER BY parade_date) AS run FROM days WHERE missed
)
SELECT
    dli_number,
    min(parade_date) AS streak_start,
    max(parade_date) AS streak_end,
    count(*)::INT AS missed_parades,
    count_if(had_excuse)::INT AS excused_parades,
    min(from_end) = 1 AS is_open
FROM missed_days
GROUP BY dli_number, run
HAVING count(*) >= 3
