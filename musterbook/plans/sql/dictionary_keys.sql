-- A sort key that ignores case and accents, for each text that decides between rows.
-- It is the Unicode sort key up to the first byte 01, after which accents and case follow.
SELECT phrase, regexp_extract(icu_sort_key(phrase, 'en'), '^((?:..)*?)01', 1) AS sort_key
FROM (
    SELECT full_name AS phrase FROM registration
    UNION SELECT attendance_status FROM attendance
    UNION SELECT attendance_status FROM attendance_updates
    UNION SELECT assigned_date FROM rank_details
    UNION SELECT camp_type FROM camp_details
)
