WITH placed(layer, table_name, slice, dli_number) AS (
    SELECT 'silver', 'attendance', strftime(parade_date, '%Y-%m'), dli_number FROM silver_attendance
    UNION ALL SELECT 'silver', 'rank_details', year(assigned_date), dli_number FROM silver_ranks
    UNION ALL SELECT 'silver', 'camp_details', camp_year, dli_number FROM silver_camps
    UNION ALL SELECT 'silver', 'certificate_results', passing_year, dli_number FROM silver_certificates
    UNION ALL SELECT 'gold', 'fct_attendance', strftime(parade_date, '%Y-%m'), dli_number FROM fct_attendance
    UNION ALL SELECT 'gold', 'fct_rank_assignment', year(assigned_date), dli_number FROM fct_rank_assignment
    UNION ALL SELECT 'gold', 'fct_camp_participation', camp_year, dli_number FROM fct_camp_participation
    UNION ALL SELECT 'gold', 'agg_cadet_annual_metrics', year, dli_number FROM agg_cadet_annual_metrics
    UNION ALL
    SELECT
        'gold', 'fct_certificate_achievement', if(certificate_type IN ('A', 'B', 'C'), certificate_type, NULL),
        dli_number
    FROM fct_certificate_achievement
)
SELECT
    layer, table_name, slice,
    count(*) AS row_count,
    count(DISTINCT dli_number) AS cadets,
    min(dli_number) AS min_key,
    max(dli_number) AS max_key
FROM placed
GROUP BY ALL
