SELECT
    year, quarter, directorate,
    rank_id AS rank_level,
    rank_name,
    -- The titles of rank levels 1 to 8.
    [
        'Senior Under Officer', 'Junior Under Officer', 'Company Quartermaster Sergeant',
        'Company Sergeant Major', 'Sergeant', 'Corporal', 'Lance Corporal', 'Cadet'
    ][rank_id] AS rank_description,
    count(*) AS promotions,
    count(*) FILTER (is_current_rank = 1) AS still_held
FROM fct_rank_assignment
JOIN cadets USING (dli_number)
JOIN dim_date ON calendar_date = assigned_date
WHERE rank_id IS NOT NULL
GROUP BY ALL
