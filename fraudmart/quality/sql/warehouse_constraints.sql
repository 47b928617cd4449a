WITH judged(table_name, key, lacks_value, too_long) AS (
    SELECT 'dwh_dim_clients', client_id, create_dt IS NULL,
           length(client_id) > 16 OR greatest(length(passport_num), length(phone)) > 32
           OR greatest(length(last_name), length(first_name), length(patronymic)) > 64
    FROM dwh_dim_clients
    UNION ALL
    SELECT 'dwh_dim_accounts', account_num, create_dt IS NULL,
           length(account_num) > 32 OR length(client) > 16
    FROM dwh_dim_accounts
    UNION ALL
    SELECT 'dwh_dim_cards', card_num, create_dt IS NULL,
           greatest(length(card_num), length(account_num)) > 32
    FROM dwh_dim_cards
    UNION ALL
    SELECT 'dwh_dim_terminals', terminal_id, create_dt IS NULL,
           greatest(length(terminal_id), length(terminal_type)) > 32
           OR length(terminal_city) > 64 OR length(terminal_address) > 256
    FROM dwh_dim_terminals
    UNION ALL
    SELECT 'dwh_fact_transactions', trans_id, false,
           greatest(length(trans_id), length(card_num), length(oper_type), length(oper_result),
                    length(terminal)) > 32
    FROM dwh_fact_transactions
), counted AS (
    SELECT table_name, count(*) FILTER (copies > 1) AS unique_key,
           count(copies) FILTER (lacks_value OR key IS NULL) AS required_values,
           count(*) FILTER (too_long) AS text_widths
    FROM unnest(['dwh_dim_clients', 'dwh_dim_accounts', 'dwh_dim_cards', 'dwh_dim_terminals',
                 'dwh_fact_transactions']) AS names(table_name)
    LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY table_name, key) AS copies FROM judged)
        USING (table_name)
    GROUP BY table_name
)
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE table_name) INTO NAME constraint_name VALUE violations)
UNION ALL
SELECT 'dwh_dim_accounts', 'parent_of_client', count(client)
FROM dwh_dim_accounts ANTI JOIN dwh_dim_clients ON client_id = client
UNION ALL
SELECT 'dwh_dim_cards', 'parent_of_account_num', count(account_num)
FROM dwh_dim_cards ANTI JOIN dwh_dim_accounts USING (account_num)
UNION ALL
SELECT 'dwh_fact_transactions', 'parent_of_card_num', count(card_num)
FROM dwh_fact_transactions ANTI JOIN dwh_dim_cards USING (card_num)
UNION ALL
SELECT 'dwh_fact_transactions', 'parent_of_terminal', count(terminal)
FROM dwh_fact_transactions ANTI JOIN dwh_dim_terminals ON terminal_id = terminal
