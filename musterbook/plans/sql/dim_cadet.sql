-- The cadet dimension without its surrogate key.
WITH activity AS (
    SELECT dli_number, 'parade' AS kind FROM silver_attendance
    UNION ALL SELECT dli_number, 'camp' FROM silver_camps
    UNION ALL SELECT dli_number, certificate_type FROM silver_certificates
), tallies AS (
    SELECT dli_number, histogram(kind) AS tally FROM activity GROUP BY ALL
), newest AS (
    SELECT DISTINCT ON (dli_number) * FROM silver_ranks ORDER BY assigned_date DESC NULLS LAST
)
SELECT
    cadet.*,
    coalesce(rank_name, 'CDT') AS current_rank,
    assigned_date AS latest_rank_date,
    if(tally['B'] > 0, 'Completed', 'Not Completed') AS b_certificate_status,
    if(tally['C'] > 0, 'Completed', 'Not Completed') AS c_certificate_status,
    coalesce(tally['camp'], 0)::INT AS total_camp_count,
    coalesce(tally['parade'], 0)::INT AS total_attendance_records
FROM cadets cadet
LEFT JOIN tallies USING (dli_number)
LEFT JOIN newest USING (dli_number)
