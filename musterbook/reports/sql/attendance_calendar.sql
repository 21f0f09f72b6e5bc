SELECT
    day.*,
    count(source_id) AS records,
    count(*) FILTER (attendance_status = 'Present') AS present_count,
    avg((attendance_status = 'Present')::INT) AS present_rate
FROM dim_date day
LEFT JOIN fct_attendance ON parade_date = calendar_date AND is_registered = 1
GROUP BY ALL
