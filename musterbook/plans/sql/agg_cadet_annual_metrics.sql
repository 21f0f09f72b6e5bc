-- The annual metrics without their surrogate keys.
WITH activity AS (
    SELECT dli_number, year(parade_date) AS year, attendance_status AS kind, parade_date FROM silver_attendance
    UNION ALL SELECT dli_number, camp_year, 'camp', NULL FROM silver_camps
    UNION ALL SELECT dli_number, year(assigned_date), 'rank', NULL FROM silver_ranks
)
SELECT
    dli_number,
    year::INT AS year,
    count(DISTINCT parade_date)::INT AS total_parades,
    count_if(kind = 'Present')::INT AS present_count,
    count_if(kind = 'Absent')::INT AS absent_count,
    0 AS leave_count,
    try_cast((20000::BIGINT * present_count + total_parades) // nullif(2 * total_parades, 0) * 0.01 AS DECIMAL(5, 2))
        AS attendance_percentage,
    count_if(kind = 'camp')::INT AS camps_attended,
    count_if(kind = 'rank')::INT AS ranks_held
FROM activity
SEMI JOIN silver_registration USING (dli_number)
GROUP BY dli_number, year
HAVING total_parades > 0
