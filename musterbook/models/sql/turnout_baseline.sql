-- What the forecast returns, apart from the learned rate.
WITH entries AS (
    SELECT unit, parade_date, (attendance_status = 'Present')::INT AS came
    FROM silver_attendance
    JOIN silver_unit USING (dli_number)
), earlier AS (
    SELECT * FROM entries WHERE year(parade_date) < 2026
)
SELECT
    unit,
    month(parade_date)::INT AS month,
    count(*) AS records,
    avg(came) AS actual_rate,
    coalesce(
        (SELECT avg(came) FROM earlier WHERE earlier.unit IS NOT DISTINCT FROM entries.unit),
        (SELECT avg(came) FROM earlier),
        0.5
    ) AS baseline_rate
FROM entries
WHERE year(parade_date) = 2026
GROUP BY unit, month
