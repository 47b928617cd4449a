-- uses: loaded_row_counts
WITH figures AS (
    SELECT 'row_counts' AS section, table_name AS item, 0 AS sort_key, cnt,
           NULL::TIMESTAMP AS at_time
    FROM loaded_row_counts
    UNION ALL
    SELECT 'duplicates', unnest(['dup_trans_id', 'dup_passport_blacklist', 'dup_rep_fraud']),
           unnest([1, 2, 3]), 0, NULL
    UNION ALL
    SELECT 'fraud_types', event_type, -count(*), count(*), NULL FROM backfill GROUP BY event_type
    UNION ALL
    SELECT 'latest_report', 'latest_report_dt', 0, NULL, max(report_dt) FROM backfill
    UNION ALL
    SELECT 'source_marks', name, 0, NULL, coalesce(max(change_dt), DATE '2024-03-28')
    FROM (VALUES ('accounts'), ('cards'), ('clients')) AS sources(name)
    LEFT JOIN (FROM source_rows WHERE EXISTS (FROM loaded_days)) ON source_table = name
    GROUP BY name
    UNION ALL
    SELECT 'file_loads', strftime(day, '%d%m%Y'), 0, NULL, day + 1
    FROM (FROM loaded_days UNION SELECT DATE '2024-03-28')
)
SELECT section, item,
       (row_number() OVER (PARTITION BY section ORDER BY sort_key, item))::INT AS position,
       cnt, at_time
FROM figures
