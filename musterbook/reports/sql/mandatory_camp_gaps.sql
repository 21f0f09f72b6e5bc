SELECT dli_number, full_name, unit, cadet_year, count(camp_id) AS other_camps, max(camp_year) AS last_camp_year
FROM cadets
LEFT JOIN silver_camps USING (dli_number)
WHERE is_active = 1
GROUP BY ALL
HAVING count(*) FILTER (camp_type = 'CATC') = 0
