WITH events(dli_number, turn, source_id, event_year, event_date, label, detail) AS (
    SELECT dli_number, 1, source_id, year(assigned_date), assigned_date, rank_name, NULL FROM fct_rank_assignment
    UNION ALL
    SELECT dli_number, 2, source_id, year(parade_date), parade_date, attendance_status, NULL FROM fct_attendance
    UNION ALL
    SELECT dli_number, 3, source_id, camp_year, NULL, camp_type, camp_location FROM fct_camp_participation
    UNION ALL
    SELECT dli_number, 4 + is_retry, source_id, passing_year, NULL, certificate_type, grade
    FROM fct_certificate_achievement
)
SELECT
    dli_number,
    row_number() OVER (
        PARTITION BY dli_number ORDER BY event_year NULLS FIRST, event_date NULLS LAST, turn, source_id
    ) AS event_no,
    ['rank', 'parade', 'camp', 'certificate', 'retry'][turn] AS event_type,
    source_id, event_year::INT AS event_year, event_date, label, detail
FROM events
SEMI JOIN silver_registration USING (dli_number)
