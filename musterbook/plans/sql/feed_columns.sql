-- The columns of the six feeds, in file order.
SELECT table_name, column_name, ordinal_position AS position, data_type = 'INTEGER' AS is_integer
FROM information_schema.columns
WHERE table_name IN ('registration', 'ncc_unit', 'attendance', 'rank_details', 'camp_details', 'certificate_results')
