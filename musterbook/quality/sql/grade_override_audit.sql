SELECT
    passing_year,
    source_grade,
    grade AS curve_grade,
    count(*) AS attempts,
    count(*) / sum(count(*)) OVER (PARTITION BY passing_year) AS share_of_year
FROM silver_certificates
JOIN certificate_attempts USING (certificate_id)
WHERE is_retry = 0
GROUP BY passing_year, source_grade, grade
