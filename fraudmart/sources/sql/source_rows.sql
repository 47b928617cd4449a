-- The rows of all three sources in one shape, and whether the mark 2024-03-28 extracts them.
SELECT *,
       coalesce(change_dt > DATE '2024-03-28',
                count(change_dt) OVER (PARTITION BY source_table) = 0) AS is_extracted
FROM (
    SELECT 'clients' AS source_table, client_id AS record_key, NULL::VARCHAR AS parent_key,
           [last_name, first_name, patronymic, date_of_birth::VARCHAR, passport_num,
            passport_valid_to::VARCHAR, phone] AS attributes,
           length(client_id) > 16
               OR greatest(length(last_name), length(first_name), length(patronymic)) > 64
               OR greatest(length(passport_num), length(phone)) > 32 AS too_long,
           coalesce(update_dt, create_dt) AS change_dt
    FROM src_clients
    UNION ALL
    SELECT 'accounts', account, client, [valid_to::VARCHAR, client],
           length(account) > 32 OR length(client) > 16, coalesce(update_dt, create_dt)
    FROM src_accounts
    UNION ALL
    SELECT 'cards', card_num, account, [account],
           length(card_num) > 32 OR length(account) > 32, coalesce(update_dt, create_dt)
    FROM src_cards
)
