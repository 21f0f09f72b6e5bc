WITH entries AS (
    SELECT dli_number, parade_date, unit FROM silver_attendance JOIN silver_unit USING (dli_number)
), parades AS (
    SELECT unit, parade_date, count(DISTINCT dli_number) AS cadets_on_roll FROM entries GROUP BY ALL
), service AS (
    SELECT dli_number, unit, list(DISTINCT parade_date) AS days FROM entries GROUP BY ALL
)
SELECT dli_number, parade_date, unit, cadets_on_roll
FROM service
JOIN parades USING (unit)
WHERE cadets_on_roll >= 5 AND parade_date BETWEEN list_min(days) AND list_max(days) AND parade_date NOT IN days
