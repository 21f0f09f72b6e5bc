-- Silver attendance as a full load of the feed and its late updates together would give it.
SELECT cleaned.* FROM roll_entries WHERE attendance_id IS NOT NULL AND standing = 1 AND rejection IS NULL
