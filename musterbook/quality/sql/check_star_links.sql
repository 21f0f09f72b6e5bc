WITH links(table_name, column_name, parent_table, keys) AS (
    VALUES
        ('fct_attendance', 'cadet_id', 'dim_cadet', (SELECT list(nullif(is_registered, 0)) FROM fct_attendance)),
        ('fct_camp_participation', 'cadet_id', 'dim_cadet',
            (SELECT list(nullif(is_registered, 0)) FROM fct_camp_participation)),
        ('fct_rank_assignment', 'cadet_id', 'dim_cadet',
            (SELECT list(nullif(is_registered, 0)) FROM fct_rank_assignment)),
        ('fct_certificate_achievement', 'cadet_id', 'dim_cadet',
            (SELECT list(nullif(is_registered, 0)) FROM fct_certificate_achievement)),
        ('agg_cadet_annual_metrics', 'cadet_id', 'dim_cadet', (SELECT list(1) FROM agg_cadet_annual_metrics)),
        ('fct_attendance', 'parade_date_id', 'dim_date', (SELECT list(parade_date_id) FROM fct_attendance)),
        ('fct_rank_assignment', 'assigned_date_id', 'dim_date',
            (SELECT list(assigned_date_id) FROM fct_rank_assignment)),
        ('fct_rank_assignment', 'rank_id', 'dim_rank', (SELECT list(rank_id) FROM fct_rank_assignment)),
        ('fct_camp_participation', 'camp_type_id', 'dim_camp',
            (SELECT list(camp_type_id) FROM fct_camp_participation)),
        ('fct_certificate_achievement', 'certificate_id', 'dim_certificate',
            (SELECT list(certificate_id) FROM fct_certificate_achievement))
), judged AS (
    -- Other keys come from their dimension, so only dates can dangle.
    SELECT
        * EXCLUDE keys,
        coalesce(keys, []) AS used,
        [k FOR k IN used IF parent_table = 'dim_date' AND k NOT BETWEEN 20200101 AND 20301231] AS dangling
    FROM links
)
SELECT
    * EXCLUDE (used, dangling),
    parent_table = 'dim_cadet' AS enforced,
    len(used) AS row_count,
    len(used) - list_count(used) AS null_rows,
    len(dangling) AS dangling_rows,
    len(list_distinct(dangling)) AS dangling_keys
FROM judged
