-- What the exam model returns, apart from the learned risk.
SELECT
    certificate_id,
    dli_number,
    count(*) AS prior_records,
    avg((attendance_status = 'Absent')::INT) AS prior_absence_rate,
    MAP {'A': 0, 'B': 0, 'C': 0, 'D': 1, 'F': 1}[source_grade] AS label,
    regexp_matches(dli_number, '[012]$') AS is_holdout
FROM certificate_year_repair
JOIN certificate_attempts USING (certificate_id, dli_number)
JOIN silver_attendance USING (dli_number)
WHERE year(parade_date) < passing_year
GROUP BY ALL
