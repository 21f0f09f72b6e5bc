SELECT cleaned.* FROM attendance_outcomes WHERE outcome = 'kept'
