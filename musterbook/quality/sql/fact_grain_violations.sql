WITH facts AS (
    SELECT 'fct_attendance' AS table_name, dli_number, parade_date::VARCHAR AS grain_value, attendance_status AS mark
    FROM fct_attendance
    UNION ALL
    SELECT 'fct_certificate_achievement', dli_number, certificate_type, grade
    FROM fct_certificate_achievement
    WHERE is_passed = 1 AND certificate_type IS NOT NULL
)
SELECT * EXCLUDE mark, count(*) AS row_count, count(DISTINCT mark) > 1 AS is_conflicting
FROM facts
GROUP BY ALL
HAVING row_count > 1
