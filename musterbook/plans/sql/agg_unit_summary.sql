-- The unit summary without its surrogate key.
WITH newest AS (
    SELECT DISTINCT ON (dli_number) dli_number, (attendance_percentage * 100)::BIGINT AS hundredths
    FROM agg_cadet_annual_metrics
    ORDER BY year DESC
), promoted AS (
    SELECT dli_number, count(*) AS ranks FROM silver_ranks GROUP BY ALL
)
SELECT
    unit,
    directorate,
    squadron,
    count(*)::INT AS total_cadets,
    count_if(is_active = 1)::INT AS active_cadets,
    total_cadets - active_cadets AS completed_cadets,
    ((2 * coalesce(sum(hundredths), 0)::BIGINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(5, 2)
        AS avg_attendance_percentage,
    coalesce(sum(sum(ranks) FILTER (unit || squadron IS NOT NULL)) OVER (PARTITION BY unit, squadron), 0)::INT
        AS total_ranks_assigned
FROM cadets
LEFT JOIN newest USING (dli_number)
LEFT JOIN promoted USING (dli_number)
GROUP BY unit, directorate, squadron
