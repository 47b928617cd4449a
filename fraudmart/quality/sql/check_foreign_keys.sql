-- uses: cleaned_transactions, cleaned_terminals
SELECT link_name, missing_key, count(*) AS row_count
FROM (
    SELECT 'account_client' AS link_name, client AS missing_key FROM src_accounts
    UNION ALL SELECT 'card_account', account FROM src_cards
    UNION ALL SELECT 'transaction_card', card_num FROM cleaned_transactions
    UNION ALL SELECT 'transaction_terminal', terminal FROM cleaned_transactions
)
ANTI JOIN (
    SELECT 'account_client' AS link_name, client_id AS missing_key FROM dwh_dim_clients
    UNION ALL SELECT 'account_client', client_id FROM src_clients
    UNION ALL SELECT 'card_account', account_num FROM dwh_dim_accounts
    UNION ALL SELECT 'card_account', account FROM src_accounts
    UNION ALL SELECT 'transaction_card', card_num FROM dwh_dim_cards
    UNION ALL SELECT 'transaction_card', card_num FROM src_cards
    UNION ALL SELECT 'transaction_terminal', terminal_id FROM dwh_dim_terminals
    UNION ALL SELECT 'transaction_terminal', terminal_id FROM cleaned_terminals
) USING (link_name, missing_key)
WHERE missing_key IS NOT NULL
GROUP BY ALL
