SELECT
    strftime(day, '%Y%m%d')::INT AS date_id,
    day::DATE AS calendar_date,
    strftime(day, '%w')::INT + 1 AS day_of_week,
    strftime(day, '%A') AS day_name,
    strftime(day, '%U')::INT AS week_of_year,
    strftime(day, '%m')::INT AS month,
    strftime(day, '%B') AS month_name,
    (month + 2) // 3 AS quarter,
    strftime(day, '%Y')::INT AS year,
    (isodow(day) > 5)::INT AS is_weekend
FROM generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) days(day)
