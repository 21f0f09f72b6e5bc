-- The camp fact without its surrogate keys.
SELECT
    * RENAME (camp_id AS source_id),
    (dli_number IN (SELECT dli_number FROM silver_registration))::INT AS is_registered,
    list_position(['CATC', 'NIC', 'TSC', 'Army Attachment', 'ALC', 'RDC', 'EBSB'], camp_type) AS camp_type_id,
    1 AS is_completed
FROM silver_camps
WHERE dli_number IS NOT NULL
