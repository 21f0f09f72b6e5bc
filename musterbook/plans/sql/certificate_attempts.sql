-- The winning row of each certificate id, cleaned, with the examiner's grade and the year the cadet joined.
WITH chosen AS (
    SELECT DISTINCT ON (trim(certificate_id, ' ')) *
    FROM certificate_results c
    WHERE certificate_id IS NOT NULL
    ORDER BY passing_year DESC NULLS LAST, COLUMNS(c.*) NULLS FIRST
), trimmed AS (
    SELECT trim(COLUMNS(* EXCLUDE passing_year), ' '), passing_year AS raw_year FROM chosen
)
SELECT
    certificate_id,
    dli_number,
    coalesce(MAP {'A CERT': 'A', 'B CERT': 'B', 'C CERT': 'C'}[upper(certificate_type)], upper(certificate_type))
        AS certificate_type,
    upper(grade) AS source_grade,
    raw_year,
    year(joining_date)::INT AS join_year
FROM trimmed
LEFT JOIN silver_unit USING (dli_number)
