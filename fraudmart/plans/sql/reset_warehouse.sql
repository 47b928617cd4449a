-- uses: next_day as loaded_days, loaded_row_counts
SELECT table_name, cnt AS rows_before,
       if(table_name IN ('dwh_dim_clients', 'dwh_dim_accounts', 'dwh_dim_cards',
                         'meta_source_load'), cnt, 0) AS rows_after
FROM (FROM loaded_row_counts UNION ALL VALUES ('meta_source_load', 3), ('meta_file_load', 2))
