SELECT *
FROM (VALUES
    ('dwh_dim_clients', 10, (SELECT count(*) FROM dwh_dim_clients)),
    ('dwh_dim_accounts', 5, (SELECT count(*) FROM dwh_dim_accounts)),
    ('dwh_dim_cards', 4, (SELECT count(*) FROM dwh_dim_cards)),
    ('dwh_dim_terminals', 6, (SELECT count(*) FROM dwh_dim_terminals)),
    ('dwh_fact_transactions', 7, (SELECT count(*) FROM dwh_fact_transactions)),
    ('dwh_fact_passport_blacklist', 2, 0), ('rep_fraud', 6, 0),
    ('meta_source_load', 3, 3), ('meta_file_load', 3, 0),
    ('stg_transactions', 7, 0), ('stg_terminals', 4, 0), ('stg_passport_blacklist', 2, 0),
    ('stg_cards', 4, 0), ('stg_accounts', 5, 0), ('stg_clients', 10, 0)
) AS counted(table_name, column_count, cnt)
