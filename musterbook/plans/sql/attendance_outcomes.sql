-- What a full load does with each row of the attendance feed.
SELECT
    *,
    CASE
        WHEN attendance_id IS NULL THEN 'null_key'
        WHEN standing > min(standing) OVER (PARTITION BY cleaned.attendance_id) THEN 'superseded'
        ELSE coalesce(rejection, 'kept')
    END AS outcome
FROM roll_entries
WHERE NOT is_update
