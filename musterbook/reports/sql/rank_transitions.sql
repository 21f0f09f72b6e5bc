SELECT
    earlier.rank_name AS from_rank,
    later.rank_name AS to_rank,
    count(*) AS promotions,
    count(earlier.days_in_rank) AS dated_promotions,
    min(earlier.days_in_rank) AS min_days,
    median(earlier.days_in_rank) AS median_days,
    max(earlier.days_in_rank) AS max_days
FROM days_in_rank earlier
JOIN silver_ranks later ON later.dli_number = earlier.dli_number AND later.assigned_date = earlier.ended_date
GROUP BY ALL
