-- uses: source_rows
SELECT source_table, record_key, parent_key, change_dt FROM source_rows WHERE is_extracted
