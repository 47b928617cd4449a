-- uses: merged_rows
SELECT record_key AS account_num, try_cast(attributes[1] AS DATE) AS valid_to,
       attributes[2] AS client, create_dt, update_dt
FROM merged_rows
WHERE source_table = 'accounts'
