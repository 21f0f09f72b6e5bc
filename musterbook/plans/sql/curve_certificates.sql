-- Graded attempts and retries, once on the loaded attendance and once with the late updates merged in.
WITH entries AS (
    SELECT false AS is_merged, * FROM silver_attendance
    UNION ALL
    SELECT true, * FROM merged_attendance
), shares AS (
    SELECT
        is_merged,
        dli_number,
        year(parade_date) AS passing_year,
        (20000 * count_if(attendance_status = 'Present') + count(*)) // (2 * count(*)) AS points
    FROM entries
    GROUP BY ALL
), ranked AS (
    SELECT
        attempt.*,
        ('0' || regexp_replace(dli_number, '\D', '', 'g'))::HUGEINT AS key_number,
        percent_rank() OVER (
            PARTITION BY is_merged, passing_year ORDER BY coalesce(points, (key_number + 50) // 100, -1) DESC
        ) AS standing
    FROM (SELECT *, unnest([false, true]) AS is_merged FROM certificate_year_repair) attempt
    LEFT JOIN shares USING (is_merged, dli_number, passing_year)
), graded AS (
    SELECT
        *,
        -- The highest percent rank that earns an A, a B and a C.
        coalesce(
            MAP {
                2023: [0.80, 0.93, 0.98], 2024: [0.50, 0.85, 0.96], 2025: [0.85, 0.94, 0.98], 2026: [0.65, 0.88, 0.97]
            }[passing_year],
            [0.70, 0.90, 0.97]
        ) AS cutoffs,
        ['A', 'B', 'C', 'F'][1 + len([cutoff FOR cutoff IN cutoffs IF cutoff::DOUBLE < standing])] AS grade
    FROM ranked
)
SELECT is_merged, certificate_id, dli_number, certificate_type, grade, passing_year, 0 AS is_retry
FROM graded
UNION ALL
SELECT
    is_merged, certificate_id || '-R', dli_number, certificate_type,
    -- The grade of a retry by the last digit of the cadet key.
    coalesce(MAP {0: 'C', 1: 'B', 2: 'B'}[(key_number % 10)::INT], 'A'), passing_year + 1, 1
FROM graded
WHERE grade = 'F'
