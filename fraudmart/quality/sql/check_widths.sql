-- uses: cleaned_transactions, cleaned_terminals, cleaned_blacklist
WITH limits(table_name, names, max_allowed) AS (VALUES
    ('src_clients', ['client_id'], 16),
    ('src_clients', ['last_name', 'first_name', 'patronymic'], 64),
    ('src_clients', ['passport_num', 'phone'], 32),
    ('src_accounts', ['account'], 32),
    ('src_accounts', ['client'], 16),
    ('src_cards', ['card_num', 'account'], 32),
    ('feed_transactions',
     ['transaction_id', 'card_num', 'oper_type', 'oper_result', 'terminal'], 32),
    ('feed_terminals', ['terminal_id', 'terminal_type'], 32),
    ('feed_terminals', ['terminal_city'], 64),
    ('feed_terminals', ['terminal_address'], 256),
    ('feed_blacklist', ['passport'], 32)
), inputs AS (
    SELECT 'src_clients' AS table_name, * FROM src_clients
    UNION ALL BY NAME SELECT 'src_accounts' AS table_name, * FROM src_accounts
    UNION ALL BY NAME SELECT 'src_cards' AS table_name, * FROM src_cards
    UNION ALL BY NAME SELECT 'feed_transactions' AS table_name, * FROM cleaned_transactions
    UNION ALL BY NAME SELECT 'feed_terminals' AS table_name, * FROM cleaned_terminals
    UNION ALL BY NAME
    SELECT 'feed_blacklist' AS table_name, passport_num AS passport FROM cleaned_blacklist
), cells AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM inputs)
    ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE cell
)
SELECT table_name, column_name, max_allowed, coalesce(max(length(cell)), 0)::INT AS longest,
       count(*) FILTER (length(cell) > max_allowed) AS violations
FROM (SELECT table_name, unnest(names) AS column_name, max_allowed FROM limits)
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, max_allowed
