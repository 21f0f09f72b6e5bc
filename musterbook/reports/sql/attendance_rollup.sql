SELECT
    year(parade_date)::INT AS year,
    (4 - grouping(directorate) - grouping(group_name) - grouping(unit) - grouping(squadron))::INT AS depth,
    directorate, group_name, unit, squadron,
    count(*) AS records,
    count(DISTINCT dli_number) AS cadets,
    count(DISTINCT parade_date) AS parade_days,
    count(*) FILTER (attendance_status = 'Present') AS present_count,
    present_count / records AS present_rate
FROM silver_attendance
JOIN cadets USING (dli_number)
GROUP BY year, ROLLUP (directorate, group_name, unit, squadron)
