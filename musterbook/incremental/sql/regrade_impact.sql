SELECT
    certificate_id, is_retry, dli_number, certificate_type, passing_year,
    any_value(grade) FILTER (NOT is_merged) AS old_grade,
    any_value(grade) FILTER (is_merged) AS new_grade
FROM curve_certificates
GROUP BY ALL
HAVING old_grade IS DISTINCT FROM new_grade
