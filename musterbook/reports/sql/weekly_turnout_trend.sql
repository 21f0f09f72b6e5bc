WITH entries AS (
    SELECT unit, parade_date - (day_of_week - 1) AS week_start, attendance_status
    FROM silver_attendance
    JOIN silver_unit USING (dli_number)
    JOIN dim_date ON calendar_date = parade_date
), spine AS (
    SELECT unit, unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
    FROM entries
    GROUP BY unit
), weeks AS (
    SELECT
        spine.*,
        count(attendance_status) AS records,
        count(*) FILTER (attendance_status = 'Present') AS present_count
    FROM spine
    LEFT JOIN entries ON entries.unit IS NOT DISTINCT FROM spine.unit AND entries.week_start = spine.week_start
    GROUP BY ALL
), rolling AS (
    SELECT *, sum(present_count) OVER recent / nullif(sum(records) OVER recent, 0) AS rolling_rate
    FROM weeks
    WINDOW recent AS (PARTITION BY unit ORDER BY week_start RANGE INTERVAL 49 DAY PRECEDING)
)
SELECT now.*, earlier.rolling_rate AS rolling_rate_year_ago
FROM rolling now
LEFT JOIN rolling earlier ON earlier.unit IS NOT DISTINCT FROM now.unit AND earlier.week_start = now.week_start - 364
