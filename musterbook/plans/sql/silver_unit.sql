SELECT DISTINCT ON (dli_number) * EXCLUDE (statuses, priority, update_id, changed_at, raw_order)
FROM posting_rows
WHERE update_id IS NULL
ORDER BY priority NULLS LAST, cadet_year DESC NULLS LAST, raw_order
