-- Every date text in the raw tables that the cleaning rules can read, with the day it stands for.
SELECT text, try_strptime(text, ['%Y-%m-%d', '%d/%m/%Y'])::DATE AS day
FROM (
    SELECT date_of_birth AS text FROM registration
    UNION SELECT joining_date FROM ncc_unit
    UNION SELECT joining_date FROM unit_updates
    UNION SELECT parade_date FROM attendance
    UNION SELECT parade_date FROM attendance_updates
    UNION SELECT assigned_date FROM rank_details
)
WHERE text IN (strftime(day, '%Y-%m-%d'), strftime(day, '%d/%m/%Y')) AND length(text) = 10 AND year(day) > 0
