-- Every roll entry and late update, with its cleaned row and its standing among the entries of its id.
WITH sent AS (
    SELECT *, false AS is_update FROM attendance
    UNION ALL
    SELECT * EXCLUDE received_at, true FROM attendance_updates
)
SELECT
    sent.*,
    row_number() OVER (
        PARTITION BY trim(attendance_id, ' ')
        ORDER BY sort_key DESC NULLS LAST,
            attendance_id, sent.dli_number NULLS FIRST, parade_date NULLS FIRST,
            attendance_status NULLS FIRST, late_status NULLS FIRST, excused_leave NULLS FIRST
    ) AS standing,
    CASE
        WHEN posting.dli_number IS NULL THEN 'no_unit'
        WHEN day IS NULL THEN 'bad_date'
        WHEN joining_date IS NULL THEN 'no_joining_date'
        WHEN day < joining_date THEN 'before_joining'
    END AS rejection,
    {
        attendance_id: trim(attendance_id, ' '),
        dli_number: sent.dli_number,
        parade_date: day,
        attendance_status: if(upper(trim(attendance_status, ' ')) IN ('PRESENT', 'P'), 'Present', 'Absent'),
        late: if(upper(trim(late_status, ' ')) IN ('YES', 'Y'), 'Yes', 'No'),
        excused: if(upper(trim(excused_leave, ' ')) IN ('YES', 'Y'), 'Yes', 'No')
    } AS cleaned
FROM sent
LEFT JOIN dictionary_keys ON phrase = attendance_status
LEFT JOIN parsed_dates ON text = parade_date
LEFT JOIN silver_unit posting ON posting.dli_number = sent.dli_number
