SELECT
    held.unit,
    year(parade_date)::INT AS year,
    count(*) AS records,
    count(DISTINCT dli_number) AS cadets,
    count(*) FILTER (attendance_status = 'Present') AS present_count,
    count(*) FILTER (held.unit IS DISTINCT FROM now.unit) AS moved_records
FROM silver_attendance
JOIN unit_history held USING (dli_number)
JOIN unit_history now USING (dli_number)
WHERE now.is_current
    AND (held.valid_from <= parade_date::TIMESTAMP) IS NOT FALSE
    AND (held.valid_to > parade_date::TIMESTAMP) IS NOT FALSE
GROUP BY ALL
