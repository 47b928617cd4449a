-- The rows of the three stored owner dimensions, in the shape of source_rows.
SELECT 'clients' AS source_table, client_id AS record_key,
       [last_name, first_name, patronymic, date_of_birth::VARCHAR, passport_num,
        passport_valid_to::VARCHAR, phone] AS attributes,
       create_dt, update_dt
FROM dwh_dim_clients
UNION ALL
SELECT 'accounts', account_num, [valid_to::VARCHAR, client], create_dt, update_dt
FROM dwh_dim_accounts
UNION ALL
SELECT 'cards', card_num, [account_num], create_dt, update_dt FROM dwh_dim_cards
