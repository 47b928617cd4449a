-- Each delivered day's invalid rows, and how it fares in a strict run.
-- uses: cleaned_transactions, cleaned_terminals, cleaned_blacklist, pending_days
WITH judged AS (
    SELECT file_dt, 'transactions' AS feed, NOT is_valid AS bad FROM cleaned_transactions
    UNION ALL
    SELECT file_dt, 'terminals', terminal_id IS NULL OR too_long
                                 OR count(*) OVER (PARTITION BY file_dt, terminal_id) > 1
    FROM cleaned_terminals
    UNION ALL
    SELECT file_dt, 'blacklist',
           entry_dt IS NULL OR passport_num IS NULL OR length(passport_num) > 32
    FROM cleaned_blacklist
), failure AS (
    SELECT min(file_dt) FROM judged WHERE bad AND file_dt IN (FROM pending_days)
)
SELECT file_dt,
       count(*) FILTER (bad AND feed = 'transactions') AS bad_transactions,
       count(*) FILTER (bad AND feed = 'terminals') AS bad_terminals,
       count(*) FILTER (bad AND feed = 'blacklist') AS bad_blacklist,
       CASE WHEN file_dt = DATE '2024-03-28' THEN 'skipped'
            WHEN file_dt NOT IN (FROM pending_days) THEN 'incomplete'
            WHEN file_dt > (FROM failure) THEN 'blocked'
            WHEN file_dt = (FROM failure) THEN 'failed' ELSE 'loaded' END AS status
FROM judged
GROUP BY file_dt
