-- Every row of every silver table as JSON, with its first column as row_key.
SELECT 'registration' AS table_name, dli_number AS row_key, to_json(t) AS row FROM silver_registration t
UNION ALL SELECT 'ncc_unit', dli_number, to_json(t) FROM silver_unit t
UNION ALL SELECT 'attendance', attendance_id, to_json(t) FROM silver_attendance t
UNION ALL SELECT 'rank_details', rank_id, to_json(t) FROM silver_ranks t
UNION ALL SELECT 'camp_details', camp_id, to_json(t) FROM silver_camps t
UNION ALL SELECT 'certificate_results', certificate_id, to_json(t) FROM silver_certificates t
