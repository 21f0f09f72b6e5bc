WITH RECURSIVE reach AS (
    SELECT dli_number, dli_number AS reached FROM silver_registration
    UNION
    SELECT reach.dli_number, onward.dli_number
    FROM reach
    JOIN cadet_identifiers held ON held.dli_number = reached AND held.holders <= 20
    JOIN cadet_identifiers onward USING (kind, identifier)
)
SELECT dli_number, min(reached) AS cluster_key, count(*) AS cluster_size FROM reach GROUP BY ALL
