-- The size of the dimensions, facts and report after the loaded days.
-- uses: backfill
WITH any_load AS (SELECT count(*) > 0 FROM loaded_days)
SELECT 'dwh_dim_clients' AS table_name,
       if((FROM any_load), count(*), (SELECT count(*) FROM dwh_dim_clients)) AS cnt
FROM scd1_clients
UNION ALL
SELECT 'dwh_dim_accounts', if((FROM any_load), count(*), (SELECT count(*) FROM dwh_dim_accounts))
FROM scd1_accounts
UNION ALL
SELECT 'dwh_dim_cards', if((FROM any_load), count(*), (SELECT count(*) FROM dwh_dim_cards))
FROM known_cards
UNION ALL
SELECT 'dwh_dim_terminals', count(*)
FROM (SELECT terminal_id FROM terminals_by_day UNION SELECT terminal_id FROM dwh_dim_terminals)
UNION ALL
SELECT 'dwh_fact_transactions', count(*) FROM backfill_restart
UNION ALL
SELECT 'dwh_fact_passport_blacklist', count(DISTINCT (passport_num, entry_dt))
FROM cleaned_blacklist
WHERE entry_dt IS NOT NULL AND length(passport_num) <= 32 AND file_dt IN (FROM loaded_days)
UNION ALL
SELECT 'rep_fraud', count(*) FROM backfill
