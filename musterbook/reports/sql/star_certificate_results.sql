SELECT
    passing_year, certificate_type, directorate,
    count(*) AS attempts,
    count(*) FILTER (is_retry = 1) AS retries,
    count(DISTINCT dli_number) AS cadets,
    count(*) FILTER (grade = 'A') AS grade_a,
    count(*) FILTER (grade = 'B') AS grade_b,
    count(*) FILTER (grade = 'C') AS grade_c,
    count(*) FILTER (grade = 'F') AS grade_f,
    avg(is_passed) AS pass_rate
FROM fct_certificate_achievement
JOIN cadets USING (dli_number)
WHERE certificate_type IN ('A', 'B', 'C')
GROUP BY ALL
