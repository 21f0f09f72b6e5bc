SELECT
    year(parade_date)::INT AS year,
    month(parade_date)::INT AS month,
    count(*) AS row_count,
    count(DISTINCT dli_number) AS cadets,
    min(parade_date) AS first_date,
    max(parade_date) AS last_date,
    min(dli_number) AS min_key,
    max(dli_number) AS max_key
FROM fct_attendance
GROUP BY ALL
