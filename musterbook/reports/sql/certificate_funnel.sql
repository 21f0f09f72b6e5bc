WITH passes AS (
    SELECT * FROM silver_certificates WHERE grade <> 'F'
), progress AS (
    SELECT
        directorate,
        year(joining_date)::INT AS join_year,
        dli_number IN (SELECT dli_number FROM silver_attendance WHERE attendance_status = 'Present') AS parade,
        dli_number IN (SELECT dli_number FROM silver_camps WHERE camp_type = 'CATC') AS camp,
        dli_number IN (SELECT dli_number FROM passes WHERE certificate_type = 'B') AS b,
        dli_number IN (SELECT dli_number FROM passes WHERE certificate_type = 'C') AS c
    FROM cadets
)
SELECT
    directorate,
    join_year,
    count(*) AS registered,
    count(*) FILTER (parade) AS paraded,
    count(*) FILTER (parade AND camp) AS camped,
    count(*) FILTER (parade AND camp AND b) AS b_passed,
    count(*) FILTER (parade AND camp AND b AND c) AS c_passed
FROM progress
GROUP BY ALL
