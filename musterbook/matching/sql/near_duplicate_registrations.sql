-- By brute force: every cadet against every other of the same birth date.
WITH people AS (
    SELECT dli_number, date_of_birth, pincode, lower(full_name) AS name FROM silver_registration WHERE full_name <> ''
), pairs AS (
    -- DuckDB counts edits in bytes, so each code point of a pair is first given a byte of its own.
    SELECT
        one.dli_number AS first_key,
        other.dli_number AS second_key,
        array_to_string(list_distinct(string_split(one.name || other.name, '')), '') AS letters,
        array_to_string([chr(point::INT) FOR point IN range(1, 128)], '') AS bytes,
        levenshtein(translate(one.name, letters, bytes), translate(other.name, letters, bytes))::INT AS edits,
        (one.pincode = other.pincode) IS TRUE AS same_pincode
    FROM people one
    JOIN people other ON one.date_of_birth = other.date_of_birth AND one.dli_number < other.dli_number
)
SELECT * EXCLUDE (letters, bytes) FROM pairs WHERE edits <= 2
