WITH bounded AS (
    SELECT
        * EXCLUDE source_grade,
        max(raw_year) FILTER (certificate_type = 'B' AND dli_number IS NOT NULL) OVER (PARTITION BY dli_number) AS b,
        MAP {'B': join_year + 1, 'C': greatest(b, join_year + 1) + 1}[certificate_type] AS earliest
    FROM certificate_attempts
)
SELECT
    * EXCLUDE (b, earliest),
    if(certificate_type = 'A', join_year, if(raw_year < earliest, earliest, raw_year)) AS passing_year
FROM bounded
