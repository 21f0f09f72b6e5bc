-- The winning rank records of posted cadets, numbered along each cadet's timeline.
WITH chosen AS (
    SELECT DISTINCT ON (trim(rank_id, ' ')) r.*
    FROM rank_details r
    LEFT JOIN dictionary_keys ON phrase = assigned_date
    WHERE rank_id IS NOT NULL
    ORDER BY sort_key DESC NULLS LAST, COLUMNS(r.*) NULLS FIRST
), cleaned AS (
    SELECT
        trim(rank_id, ' ') AS rank_id,
        posting.dli_number,
        upper(trim(rank_name, ' ')) AS spelling,
        -- Other spellings of ranks, and then all ranks, highest first.
        coalesce(MAP {'CADET': 'CDT', 'SERGEANT': 'SGT', 'J U O': 'JUO', 'L/CPL': 'LCPL'}[spelling], spelling) AS name,
        list_position(['SUO', 'JUO', 'CQMS', 'CSM', 'SGT', 'CPL', 'LCPL', 'CDT'], name) AS rank_key,
        if(day IS NULL, NULL, greatest(joining_date - day, 0))::INT AS days_moved,
        day + days_moved AS assigned_date
    FROM chosen
    JOIN silver_unit posting ON posting.dli_number = trim(chosen.dli_number, ' ')
    LEFT JOIN parsed_dates ON text = assigned_date
)
SELECT
    rank_id, dli_number, name AS rank_name, assigned_date, rank_key, days_moved,
    coalesce(rank_key, 8) AS rank_level,
    row_number() OVER (PARTITION BY dli_number ORDER BY assigned_date NULLS FIRST, rank_level, rank_id) AS step
FROM cleaned
