WITH cadet_years AS (
    SELECT
        directorate, unit, this.year, this.camps_attended, this.ranks_held,
        (this.attendance_percentage * 100)::BIGINT AS points,
        points - (earlier.attendance_percentage * 100)::BIGINT AS change
    FROM agg_cadet_annual_metrics this
    JOIN cadets USING (dli_number)
    LEFT JOIN agg_cadet_annual_metrics earlier ON earlier.dli_number = this.dli_number AND earlier.year = this.year - 1
), unit_years AS (
    SELECT
        directorate, unit, year,
        count(*) AS cadets,
        sum(camps_attended)::BIGINT AS camps_attended,
        sum(ranks_held)::BIGINT AS ranks_held,
        (((2 * sum(points) + count(points)) // (2 * count(points)))::BIGINT * 0.01)::DECIMAL(5, 2)
            AS avg_attendance_percentage,
        count(change) AS compared_cadets,
        count(*) FILTER (change > 0) AS improved_cadets,
        count(*) FILTER (change < 0) AS declined_cadets,
        ((sign(sum(change)) * ((2 * abs(sum(change)) + count(change)) // (2 * count(change))))::BIGINT * 0.01)
            ::DECIMAL(5, 2) AS avg_change
    FROM cadet_years
    GROUP BY ALL
), strength AS (
    SELECT directorate, unit, sum(total_cadets)::BIGINT AS total_cadets, sum(active_cadets)::BIGINT AS active_cadets
    FROM agg_unit_summary
    GROUP BY ALL
)
SELECT years.*, total_cadets, active_cadets
FROM unit_years years
JOIN strength
    ON years.directorate IS NOT DISTINCT FROM strength.directorate AND years.unit IS NOT DISTINCT FROM strength.unit
