-- By brute force: every spelling against every other of its column.
WITH counts AS (
    SELECT column_name, upper(trim(value, ' ')) AS text, count(*) AS n
    FROM raw_cells
    WHERE column_name IN ('college', 'city', 'state', 'camp_location') AND length(text) >= 5
    GROUP BY ALL
), pairs AS (
    -- DuckDB counts edits in bytes, so each code point of a pair is first given a byte of its own.
    SELECT
        column_name,
        rare.text AS spelling,
        common.text AS suggestion,
        array_to_string(list_distinct(string_split(spelling || suggestion, '')), '') AS letters,
        array_to_string([chr(point::INT) FOR point IN range(1, 128)], '') AS bytes,
        levenshtein(translate(spelling, letters, bytes), translate(suggestion, letters, bytes))::INT AS edits,
        rare.n AS spelling_rows,
        common.n AS suggestion_rows
    FROM counts rare
    JOIN counts common USING (column_name)
    WHERE common.n >= 5 * rare.n AND abs(length(rare.text) - length(common.text)) <= 2
)
SELECT DISTINCT ON (column_name, spelling) * EXCLUDE (letters, bytes)
FROM pairs
WHERE edits <= 2
ORDER BY edits, suggestion_rows DESC, suggestion
