WITH serving AS (
    SELECT dli_number, directorate, last_day(joining_date + to_months(unnest(range(36))::INT)) AS month_end
    FROM silver_unit
)
SELECT
    month_end,
    directorate,
    coalesce(held.rank_name, 'CDT') AS rank_name,
    count(*) AS cadets,
    count(*) FILTER (last_day(assigned_date) = month_end) AS newly_ranked
FROM serving
ASOF LEFT JOIN silver_ranks held
    ON held.dli_number = serving.dli_number AND month_end >= coalesce(assigned_date, DATE '0001-01-01')
WHERE month_end BETWEEN DATE '2020-01-31' AND DATE '2026-12-31'
GROUP BY ALL
