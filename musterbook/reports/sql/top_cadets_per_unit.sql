WITH contestants AS (
    SELECT
        unit,
        year(parade_date)::INT AS year,
        dli_number,
        full_name,
        count(DISTINCT parade_date)::INT AS present_days,
        (count(DISTINCT parade_date) FILTER (late = 'Yes'))::INT AS late_days
    FROM silver_attendance
    JOIN cadets USING (dli_number)
    WHERE attendance_status = 'Present' AND unit IS NOT NULL
    GROUP BY ALL
)
SELECT
    unit,
    year,
    rank() OVER (PARTITION BY unit, year ORDER BY present_days DESC, late_days)::INT AS place,
    * EXCLUDE (unit, year)
FROM contestants
QUALIFY place <= 3
