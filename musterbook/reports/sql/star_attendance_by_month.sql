SELECT
    directorate, squadron, gender, year, month, is_weekend,
    count(*) AS records,
    count(DISTINCT dli_number) AS cadets,
    count(*) FILTER (attendance_status = 'Present') AS present_count,
    count(*) FILTER (is_late = 1) AS late_count,
    count(*) FILTER (is_excused = 1) AS excused_count,
    avg((attendance_status = 'Present')::INT) AS present_rate
FROM fct_attendance
JOIN cadets USING (dli_number)
JOIN dim_date ON calendar_date = parade_date
GROUP BY ALL
