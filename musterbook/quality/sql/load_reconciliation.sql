WITH feeds AS (
    SELECT
        table_name,
        count(*) AS sent,
        count(key_value) AS keyed,
        count(DISTINCT key_value) AS winning,
        if(table_name = 'rank_details', (SELECT count(*) FROM rank_records), count(DISTINCT key_value)) AS posted,
        if(table_name = 'rank_details', (SELECT count(*) FROM silver_ranks), count(DISTINCT key_value)) AS kept
    FROM raw_rows
    WHERE table_name <> 'attendance'
    GROUP BY table_name
), outcomes AS (
    SELECT
        table_name,
        unnest(['null_key', 'superseded', 'no_unit', 'not_promotion', 'kept']) AS outcome,
        unnest([sent - keyed, keyed - winning, winning - posted, posted - kept, kept]) AS row_count
    FROM feeds
    UNION ALL
    SELECT 'attendance', outcome, count(*) FROM attendance_outcomes GROUP BY outcome
    UNION ALL
    SELECT 'certificate_results', 'retry_added', count(*) FROM silver_certificates WHERE is_retry = 1
)
SELECT * FROM outcomes WHERE row_count > 0
