WITH limits AS (
    SELECT max_length, unnest(string_split(names, ' ')) AS column_name
    FROM (
        VALUES
            (10, 'gender pincode'),
            (20, 'dli_number attendance_id rank_id camp_id certificate_id aadhaar_number certificate_type'),
            (30, 'enrollment_status rank_name'),
            (50, 'city state college_roll_number camp_type'),
            (100, 'full_name email father_name mother_name college course'),
            (100, 'unit directorate group_name squadron camp_location')
    ) widths(max_length, names)
), cells AS (
    SELECT *, unnest(json_keys(row)) AS column_name FROM silver_rows
)
SELECT table_name, row_key, column_name, max_length, length(row ->> column_name)::INT AS actual_length
FROM cells
JOIN limits USING (column_name)
WHERE actual_length > max_length
