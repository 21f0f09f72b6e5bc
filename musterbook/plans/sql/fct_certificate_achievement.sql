-- The certificate fact without its surrogate keys.
SELECT
    * RENAME (certificate_id AS source_id),
    (dli_number IN (SELECT dli_number FROM silver_registration))::INT AS is_registered,
    list_position(['A', 'B', 'C'], certificate_type) AS certificate_id,
    (grade <> 'F')::INT AS is_passed
FROM silver_certificates
WHERE dli_number IS NOT NULL
