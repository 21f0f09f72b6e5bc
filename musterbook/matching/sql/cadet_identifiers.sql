-- Each cadet's well-formed identifiers, with the number of cadets who give the same one.
WITH given AS (
    SELECT DISTINCT
        dli_number,
        unnest(['national_id', 'email', 'phone', 'phone']) AS kind,
        unnest([regexp_replace(aadhaar_number, '\D', '', 'g'), email, mobile_number, alternate_mobile_number])
            AS identifier
    FROM silver_registration
)
SELECT *, count(*) OVER (PARTITION BY kind, identifier) AS holders
FROM given
WHERE regexp_full_match(kind || ' ' || identifier, '(?s)national_id \d{12}|email .*@.*|phone \d{10}')
