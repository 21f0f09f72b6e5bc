-- Feed rows and notices, cleaned alike. A feed row has no update_id, and its raw_order settles ties.
WITH sent AS (
    SELECT *, row_number() OVER (
        ORDER BY dli_number, unit NULLS FIRST, group_name NULLS FIRST, directorate NULLS FIRST,
            squadron NULLS FIRST, joining_date NULLS FIRST, enrollment_status NULLS FIRST
    ) AS raw_order
    FROM ncc_unit
    UNION ALL BY NAME
    SELECT * FROM unit_updates
)
SELECT
    trim(dli_number, ' ') AS dli_number,
    trim(unit, ' ') AS unit,
    trim(directorate, ' ') AS directorate,
    trim(group_name, ' ') AS group_name,
    coalesce(
        [name FOR name IN ['Alpha', 'Bravo', 'Charlie', 'Delta'] IF trim(squadron, ' ') ILIKE name || '%'][1],
        trim(squadron, ' ')
    ) AS squadron,
    cadet_year,
    day AS joining_date,
    ['Active', 'Enrolled', 'Completed', 'Passed Out', 'Inactive'] AS statuses,
    list_position([upper(name) FOR name IN statuses], upper(trim(enrollment_status, ' '))) AS priority,
    coalesce(statuses[priority], trim(enrollment_status, ' ')) AS enrollment_status,
    update_id,
    changed_at,
    raw_order
FROM sent
LEFT JOIN parsed_dates ON text = joining_date
WHERE dli_number IS NOT NULL
