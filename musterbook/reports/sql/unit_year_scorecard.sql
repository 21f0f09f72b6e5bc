WITH events AS (
    SELECT dli_number, year(parade_date) AS year, attendance_status AS kind FROM silver_attendance
    UNION ALL SELECT dli_number, camp_year, 'camp' FROM silver_camps
    UNION ALL SELECT dli_number, year(assigned_date), 'rank' FROM silver_ranks
    UNION ALL SELECT dli_number, passing_year, if(grade = 'F', 'failed', 'passed') FROM silver_certificates
)
SELECT
    unit,
    year::INT AS year,
    count(DISTINCT dli_number) AS cadets,
    count(*) FILTER (kind IN ('Present', 'Absent')) AS attendance_records,
    count(*) FILTER (kind = 'Present') / nullif(attendance_records, 0) AS present_rate,
    count(*) FILTER (kind = 'camp') AS camp_participations,
    count(*) FILTER (kind = 'rank') AS ranks_assigned,
    count(*) FILTER (kind = 'passed') AS certificates_passed,
    count(*) FILTER (kind = 'failed') AS certificates_failed
FROM events
JOIN cadets USING (dli_number)
WHERE year IS NOT NULL
GROUP BY unit, year
