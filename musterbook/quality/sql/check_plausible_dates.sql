WITH joinings AS (
    SELECT dli_number, year(joining_date) AS join_year FROM silver_unit WHERE join_year BETWEEN 2000 AND 2026
), dated(table_name, row_key, column_name, value, year, dli_number) AS (
    SELECT 'ncc_unit', dli_number, 'joining_date', joining_date::VARCHAR, year(joining_date), dli_number
    FROM silver_unit
    UNION ALL
    SELECT 'attendance', attendance_id, 'parade_date', parade_date, year(parade_date), dli_number FROM silver_attendance
    UNION ALL
    SELECT 'rank_details', rank_id, 'assigned_date', assigned_date, year(assigned_date), dli_number FROM silver_ranks
    UNION ALL
    SELECT 'camp_details', camp_id, 'camp_year', camp_year, camp_year, dli_number FROM silver_camps
    UNION ALL
    SELECT 'certificate_results', certificate_id, 'passing_year', passing_year, passing_year, dli_number
    FROM silver_certificates
    UNION ALL
    SELECT 'registration', dli_number, 'date_of_birth', date_of_birth, year(date_of_birth), dli_number
    FROM silver_registration
)
SELECT
    table_name, row_key, column_name, value,
    CASE
        WHEN year < if(table_name = 'registration', 1970, 2000) THEN 'too_early'
        WHEN year > 2026 THEN 'in_future'
        WHEN table_name <> 'registration' THEN if(year < join_year, 'before_joining', NULL)
        WHEN coalesce(join_year, 2026) - year < 12 OR join_year - year > 30 THEN 'unlikely_age'
    END AS problem
FROM dated
LEFT JOIN joinings USING (dli_number)
WHERE problem IS NOT NULL
