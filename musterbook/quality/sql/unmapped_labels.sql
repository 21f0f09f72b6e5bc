-- The labels that the cleaning rules recognize. A squadron only has to start with one of its labels.
WITH recognized(column_name, labels) AS (
    VALUES
        ('gender', ['MALE', 'FEMALE']),
        ('squadron', ['ALPHA', 'BRAVO', 'CHARLIE', 'DELTA']),
        ('enrollment_status', ['ACTIVE', 'ENROLLED', 'COMPLETED', 'PASSED OUT', 'INACTIVE']),
        ('attendance_status', ['PRESENT', 'P', 'ABSENT', 'A']),
        ('late_status', ['YES', 'Y', 'NO', 'N']),
        ('excused_leave', ['YES', 'Y', 'NO', 'N']),
        ('rank_name', [
            'SUO', 'JUO', 'J U O', 'CQMS', 'CSM', 'SGT', 'SERGEANT', 'CPL', 'LCPL', 'L/CPL', 'CDT', 'CADET'
        ]),
        ('certificate_type', ['A', 'B', 'C', 'A CERT', 'B CERT', 'C CERT'])
    UNION ALL
    SELECT column_name, list(spelling) FROM camp_labels GROUP BY ALL
), used AS (
    SELECT
        table_name,
        column_name,
        upper(trim(value, ' ')) AS label,
        count(*) AS row_count,
        count(DISTINCT cadet) AS cadets
    FROM raw_cells
    SEMI JOIN recognized USING (column_name)
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT *
FROM used
ANTI JOIN (SELECT column_name AS rule, unnest(labels) AS known FROM recognized)
    ON rule = column_name AND (label = known OR (rule = 'squadron' AND starts_with(label, known)))
