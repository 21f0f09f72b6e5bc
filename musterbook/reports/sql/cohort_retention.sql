WITH expected AS (
    SELECT dli_number, year(joining_date)::INT AS join_year, unnest(range(12))::INT AS quarter_no
    FROM silver_unit
    WHERE joining_date IS NOT NULL
), seen AS (
    SELECT DISTINCT dli_number, date_diff('month', joining_date, parade_date) // 3 AS quarter_seen
    FROM silver_attendance
    JOIN silver_unit USING (dli_number)
    WHERE attendance_status = 'Present'
)
SELECT
    join_year,
    quarter_no,
    count(*) AS cohort_size,
    count(quarter_seen) AS retained_cadets,
    retained_cadets / cohort_size AS retention
FROM expected
LEFT JOIN seen ON seen.dli_number = expected.dli_number AND quarter_seen = quarter_no
GROUP BY join_year, quarter_no
