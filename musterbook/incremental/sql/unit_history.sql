WITH changes AS (
    SELECT *, [unit, directorate, squadron, enrollment_status] AS state
    FROM posting_versions
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY dli_number ORDER BY changed_at NULLS FIRST)
)
SELECT
    dli_number,
    (row_number() OVER career)::INT AS version_no,
    unit, directorate, squadron, enrollment_status,
    changed_at AS valid_from,
    lead(changed_at) OVER career AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW career AS (PARTITION BY dli_number ORDER BY changed_at NULLS FIRST)
