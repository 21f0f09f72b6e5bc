SELECT
    year(parade_date)::INT AS year,
    coalesce(held.rank_name, 'CDT') AS rank_name,
    count(*) AS records,
    count(DISTINCT entry.dli_number) AS cadets,
    count(*) FILTER (attendance_status = 'Present') AS present_count,
    count(*) FILTER (late = 'Yes') AS late_count,
    avg((attendance_status = 'Present')::INT) AS present_rate
FROM silver_attendance entry
ASOF LEFT JOIN silver_ranks held
    ON held.dli_number = entry.dli_number AND parade_date >= coalesce(assigned_date, DATE '0001-01-01')
GROUP BY ALL
