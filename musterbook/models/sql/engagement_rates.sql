-- What the segmentation returns, apart from the learned segment.
SELECT
    dli_number,
    avg((attendance_status = 'Present')::INT) AS present_rate,
    avg((late = 'Yes')::INT) AS late_rate,
    avg((excused = 'Yes')::INT) AS excused_rate
FROM silver_attendance
GROUP BY ALL
HAVING count(*) >= 10
