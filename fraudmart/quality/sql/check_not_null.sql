SELECT table_name, column_name, len(texts) AS total_rows,
       len([text FOR text IN texts IF text IS NULL]) AS null_rows,
       len([text FOR text IN texts IF regexp_full_match(text, '[\t-\r\x85\pZ]*')]) AS blank_rows
FROM (
    SELECT table_name, column_name, coalesce(texts, []) AS texts
    FROM (VALUES
        ('src_clients', 'client_id', (SELECT list(client_id) FROM src_clients)),
        ('src_clients', 'passport_num', (SELECT list(passport_num) FROM src_clients)),
        ('src_accounts', 'account', (SELECT list(account) FROM src_accounts)),
        ('src_cards', 'card_num', (SELECT list(card_num) FROM src_cards)),
        ('feed_transactions', 'transaction_id',
         (SELECT list(transaction_id) FROM feed_transactions)),
        ('feed_terminals', 'terminal_id', (SELECT list(terminal_id) FROM feed_terminals)),
        ('feed_blacklist', 'passport', (SELECT list(passport) FROM feed_blacklist)),
        ('feed_blacklist', 'entry_dt', (SELECT list(entry_dt::VARCHAR) FROM feed_blacklist))
    ) AS required(table_name, column_name, texts)
)
