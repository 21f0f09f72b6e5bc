SELECT attendance_id, dli_number, parade_date, attendance_status, late_status, excused_leave, outcome AS reason
FROM attendance_outcomes
WHERE outcome <> 'kept'
