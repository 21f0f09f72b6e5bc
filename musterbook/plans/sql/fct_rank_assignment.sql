-- The promotion fact without its surrogate keys.
SELECT
    * RENAME (rank_id AS source_id),
    (dli_number IN (SELECT dli_number FROM silver_registration))::INT AS is_registered,
    list_position(['SUO', 'JUO', 'CQMS', 'CSM', 'SGT', 'CPL', 'LCPL', 'CDT'], rank_name) AS rank_id,
    strftime(assigned_date, '%Y%m%d')::INT AS assigned_date_id,
    NULL::INT AS days_in_rank,
    if(assigned_date = max(assigned_date) OVER (PARTITION BY dli_number), 1, 0) AS is_current_rank
FROM silver_ranks
