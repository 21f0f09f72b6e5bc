-- The attendance fact without its surrogate keys.
SELECT
    * EXCLUDE (late, excused) RENAME (attendance_id AS source_id),
    (dli_number IN (SELECT dli_number FROM silver_registration))::INT AS is_registered,
    strftime(parade_date, '%Y%m%d')::INT AS parade_date_id,
    (late = 'Yes')::INT AS is_late,
    (excused = 'Yes')::INT AS is_excused
FROM silver_attendance
