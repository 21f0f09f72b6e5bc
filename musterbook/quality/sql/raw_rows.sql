-- Every row of every feed as JSON, with its first column as raw_key.
SELECT *, trim(raw_key, ' ') AS key_value, trim(row ->> 'dli_number', ' ') AS cadet
FROM (
    SELECT 'registration' AS table_name, dli_number AS raw_key, to_json(t) AS row FROM registration t
    UNION ALL SELECT 'ncc_unit', dli_number, to_json(t) FROM ncc_unit t
    UNION ALL SELECT 'attendance', attendance_id, to_json(t) FROM attendance t
    UNION ALL SELECT 'rank_details', rank_id, to_json(t) FROM rank_details t
    UNION ALL SELECT 'camp_details', camp_id, to_json(t) FROM camp_details t
    UNION ALL SELECT 'certificate_results', certificate_id, to_json(t) FROM certificate_results t
)
