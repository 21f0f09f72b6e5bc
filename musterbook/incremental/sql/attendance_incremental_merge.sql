SELECT
    merged.*,
    CASE WHEN stored.attendance_id IS NULL THEN 'inserted' WHEN stored = merged THEN 'unchanged' ELSE 'updated' END
        AS merge_action
FROM merged_attendance merged
LEFT JOIN silver_attendance stored ON stored.attendance_id = merged.attendance_id
