SELECT
    camp_year, camp_type, camp_location, directorate,
    count(*) AS participations,
    count(DISTINCT dli_number) AS cadets,
    count(DISTINCT dli_number) FILTER (gender = 'Female') AS female_cadets,
    (camp_type_id = 1)::INT AS is_mandatory,
    -- The usual length in days of camp types 1 to 7.
    sum([14, 12, 12, 15, 12, 30, 10][camp_type_id])::BIGINT AS camp_days
FROM fct_camp_participation
JOIN cadets USING (dli_number)
GROUP BY ALL
