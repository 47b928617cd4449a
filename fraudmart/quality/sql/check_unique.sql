-- uses: source_rows, cleaned_terminals, cleaned_blacklist
SELECT table_name, key_value, count(*) AS row_count
FROM (
    SELECT 'src_' || source_table AS table_name, record_key AS key_value FROM source_rows
    UNION ALL SELECT 'feed_transactions', transaction_id FROM feed_transactions
    UNION ALL SELECT 'feed_terminals', file_dt || '|' || terminal_id FROM cleaned_terminals
    UNION ALL SELECT 'feed_blacklist', file_dt || '|' || passport_num || '|' || entry_dt
              FROM cleaned_blacklist
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
