SELECT
    unit, level, parent,
    count(*) AS cadets,
    first(parent) OVER commonest AS usual_parent,
    first(count(*)) OVER commonest AS usual_cadets
FROM (
    SELECT unit, unnest(['directorate', 'group_name']) AS level, unnest([directorate, group_name]) AS parent
    FROM silver_unit
)
WHERE unit || parent IS NOT NULL
GROUP BY unit, level, parent
WINDOW commonest AS (PARTITION BY unit, level ORDER BY count(*) DESC, parent)
QUALIFY row_number() OVER commonest > 1
