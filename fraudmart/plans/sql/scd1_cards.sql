-- uses: merged_rows
SELECT record_key AS card_num, attributes[1] AS account_num, create_dt, update_dt
FROM merged_rows
WHERE source_table = 'cards'
