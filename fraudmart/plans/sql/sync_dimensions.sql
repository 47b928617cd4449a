-- uses: synced_keys
SELECT source_table, record_key, outcome FROM synced_keys
