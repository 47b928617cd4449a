-- uses: cleaned_transactions, cleaned_terminals, cleaned_blacklist, source_rows, card_owners
WITH links AS (
    SELECT card_num, unnest(['cards', 'accounts', 'clients']) AS source_table,
           unnest([card_num, account_num, client]) AS record_key
    FROM dwh_dim_cards LEFT JOIN dwh_dim_accounts USING (account_num)
), causes AS (
    SELECT file_dt AS batch_dt, card_num, 'transaction' AS cause
    FROM cleaned_transactions
    WHERE transaction_id IS NOT NULL
      AND transaction_id NOT IN (SELECT trans_id FROM dwh_fact_transactions)
    UNION
    SELECT change_dt, card_num, 'owner'
    FROM source_rows JOIN links USING (source_table, record_key)
    WHERE change_dt > DATE '2024-03-28'
    UNION
    SELECT min(file_dt), card_num, 'passport'
    FROM cleaned_blacklist JOIN card_owners USING (passport_num)
    WHERE entry_dt IS NOT NULL
    GROUP BY card_num, entry_dt
    UNION
    SELECT file_dt, card_num, 'terminal'
    FROM cleaned_terminals listed
    JOIN dwh_dim_terminals kept USING (terminal_id)
    JOIN dwh_fact_transactions ON terminal = terminal_id
    WHERE listed.terminal_city IS DISTINCT FROM kept.terminal_city
)
SELECT batch_dt, card_num, bool_or(cause = 'transaction') AS new_transaction,
       bool_or(cause = 'owner') AS owner_changed, bool_or(cause = 'passport') AS passport_listed,
       bool_or(cause = 'terminal') AS terminal_moved
FROM causes JOIN dwh_dim_cards USING (card_num)
GROUP BY batch_dt, card_num
