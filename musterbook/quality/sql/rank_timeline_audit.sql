SELECT
    rank_id, dli_number, rank_name, assigned_date, rank_level, days_moved, best_prior_level,
    coalesce(['promotion', 'repeat', 'demotion'][sign(rank_level - best_prior_level) + 2], 'first') AS verdict
FROM rank_records this, LATERAL (
    SELECT min(rank_level) AS best_prior_level
    FROM rank_records
    WHERE dli_number = this.dli_number AND step < this.step
)
