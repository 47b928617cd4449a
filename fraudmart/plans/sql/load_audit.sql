-- uses: backfill
WITH terminal_states AS (
    SELECT terminal_id, NULL::DATE AS day, [terminal_type, terminal_city, terminal_address] AS state
    FROM dwh_dim_terminals
    UNION ALL
    SELECT terminal_id, file_dt, [terminal_type, terminal_city, terminal_address]
    FROM agreed_terminals WHERE NOT too_long AND file_dt IN (FROM loaded_days)
), changes AS (
    SELECT 'dwh_dim_terminals' AS table_name, day,
           CASE WHEN row_number() OVER in_order = 1 THEN 'inserted'
                WHEN state IS DISTINCT FROM lag(state) OVER in_order THEN 'updated' END AS outcome
    FROM terminal_states
    WINDOW in_order AS (PARTITION BY terminal_id ORDER BY day NULLS FIRST)
    UNION ALL
    SELECT 'dwh_dim_' || source_table, (SELECT min(day) FROM loaded_days), outcome FROM judged_keys
    UNION ALL
    SELECT 'dwh_fact_transactions', file_dt, 'inserted' FROM backfill_restart
    UNION ALL
    SELECT 'dwh_fact_passport_blacklist', min(file_dt), 'inserted' FROM cleaned_blacklist
    WHERE entry_dt IS NOT NULL AND length(passport_num) <= 32 AND file_dt IN (FROM loaded_days)
    GROUP BY passport_num, entry_dt
    UNION ALL
    SELECT 'rep_fraud', report_dt::DATE - 1, 'inserted' FROM backfill
), stored(table_name, rows_before) AS (VALUES
    ('dwh_dim_clients', (SELECT count(*) FROM dwh_dim_clients)),
    ('dwh_dim_accounts', (SELECT count(*) FROM dwh_dim_accounts)),
    ('dwh_dim_cards', (SELECT count(*) FROM dwh_dim_cards)),
    ('dwh_dim_terminals', (SELECT count(*) FROM dwh_dim_terminals)),
    ('dwh_fact_transactions', (SELECT count(*) FROM dwh_fact_transactions)),
    ('dwh_fact_passport_blacklist', 0), ('rep_fraud', 0)
), counted AS (
    SELECT day, table_name, rows_before, count(*) FILTER (outcome = 'inserted') AS inserted,
           count(*) FILTER (outcome = 'updated') AS updated
    FROM (FROM loaded_days, stored) LEFT JOIN changes USING (day, table_name)
    GROUP BY ALL
)
SELECT day AS file_dt, table_name,
       TIMESTAMP '2024-04-04 08:50:00' + to_minutes(10 * row_number() OVER so_far) AS loaded_at,
       inserted, updated, (rows_before + sum(inserted) OVER so_far)::BIGINT AS rows_after
FROM counted
WINDOW so_far AS (PARTITION BY table_name ORDER BY day)
