-- Registered cadets with their posting.
SELECT
    *,
    (coalesce(year(joining_date), 2026) - year(date_of_birth))::INT AS age_at_enrollment,
    if(lower(enrollment_status) IN ('completed', 'passed out', 'withdrawn'), 0, 1) AS is_active
FROM silver_registration
LEFT JOIN silver_unit USING (dli_number)
