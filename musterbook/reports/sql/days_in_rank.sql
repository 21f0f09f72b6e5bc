SELECT
    * RENAME (rank_id AS source_id),
    lead(assigned_date) OVER (PARTITION BY dli_number ORDER BY assigned_date NULLS FIRST) AS ended_date,
    if(assigned_date IS NULL, NULL, greatest(coalesce(ended_date, DATE '2026-12-31') - assigned_date, 0))::INT
        AS days_in_rank
FROM silver_ranks
