-- uses: cleaned_terminals, cleaned_blacklist
SELECT kind, entry_key, max(file_dt) AS last_listed, count(DISTINCT file_dt) AS days_listed
FROM (
    SELECT *, file_dt = max(file_dt) OVER (PARTITION BY kind) AS in_latest
    FROM (
        SELECT 'terminal' AS kind, terminal_id AS entry_key, file_dt FROM cleaned_terminals
        UNION ALL SELECT 'terminal', terminal_id, NULL FROM dwh_dim_terminals
        UNION ALL SELECT 'passport', passport_num, file_dt FROM cleaned_blacklist
    )
)
WHERE entry_key IS NOT NULL
GROUP BY kind, entry_key
HAVING count(*) FILTER (in_latest) = 0
