WITH sizes(table_name, "count") AS (
    VALUES
        ('dim_cadet', (SELECT count(*) FROM dim_cadet)),
        ('dim_date', (SELECT count(*) FROM dim_date)),
        ('dim_rank', 8),
        ('dim_certificate', 3),
        ('dim_camp', 7),
        ('fct_attendance', (SELECT count(*) FROM fct_attendance)),
        ('fct_camp_participation', (SELECT count(*) FROM fct_camp_participation)),
        ('fct_rank_assignment', (SELECT count(*) FROM fct_rank_assignment)),
        ('fct_certificate_achievement', (SELECT count(*) FROM fct_certificate_achievement)),
        ('agg_cadet_annual_metrics', (SELECT count(*) FROM agg_cadet_annual_metrics)),
        ('agg_unit_summary', (SELECT count(*) FROM agg_unit_summary))
)
SELECT MAP {'dim': 'DIMENSIONS', 'fct': 'FACTS', 'agg': 'SUMMARIES'}[table_name[:3]] AS table_group, *
FROM sizes
