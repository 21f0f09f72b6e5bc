-- Each cadet's posting from the feed, and the notice in force from each later moment.
SELECT * FROM silver_unit
UNION ALL BY NAME (
    SELECT DISTINCT ON (dli_number, changed_at) * EXCLUDE (statuses, priority, raw_order)
    FROM posting_rows
    WHERE update_id IS NOT NULL
    ORDER BY update_id DESC
)
