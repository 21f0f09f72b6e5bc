SELECT child_table AS table_name, orphan.dli_number, min(known.dli_number) AS registered_key, child_rows
FROM check_orphan_cadets orphan
JOIN silver_registration known
    ON regexp_extract_all(upper(orphan.dli_number), '[A-Z0-9]')
        = regexp_extract_all(upper(known.dli_number), '[A-Z0-9]')
WHERE parent_table = 'registration' AND regexp_matches(upper(orphan.dli_number), '[A-Z0-9]')
GROUP BY ALL
HAVING count(*) = 1
