-- What the dropout model returns, apart from the learned risk.
SELECT
    dli_number,
    count(*) AS early_records,
    avg((attendance_status = 'Absent')::INT) AS early_absence_rate,
    MAP {'inactive': 1, 'withdrawn': 1, 'completed': 0, 'passed out': 0}[lower(enrollment_status)] AS label,
    regexp_matches(dli_number, '[012]$') AS is_holdout
FROM silver_attendance
JOIN silver_unit USING (dli_number)
WHERE parade_date - joining_date < 180
GROUP BY ALL
