WITH chosen AS (
    SELECT DISTINCT ON (trim(camp_id, ' ')) c.*
    FROM camp_details c
    LEFT JOIN dictionary_keys ON phrase = camp_type
    WHERE camp_id IS NOT NULL
    ORDER BY sort_key DESC NULLS LAST, COLUMNS(c.*) NULLS FIRST
), trimmed AS (
    SELECT trim(COLUMNS(* EXCLUDE camp_year), ' '), camp_year FROM chosen
)
SELECT trimmed.* REPLACE (
    coalesce(kind.label, camp_type) AS camp_type,
    coalesce(place.label, camp_location) AS camp_location
)
FROM trimmed
LEFT JOIN camp_labels kind ON kind.column_name = 'camp_type' AND kind.spelling = upper(camp_type)
LEFT JOIN camp_labels place ON place.column_name = 'camp_location' AND place.spelling = upper(camp_location)
