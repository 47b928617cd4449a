-- uses: merged_rows
SELECT record_key AS client_id, attributes[1] AS last_name, attributes[2] AS first_name,
       attributes[3] AS patronymic, try_cast(attributes[4] AS DATE) AS date_of_birth,
       attributes[5] AS passport_num, try_cast(attributes[6] AS DATE) AS passport_valid_to,
       attributes[7] AS phone, create_dt, update_dt
FROM merged_rows
WHERE source_table = 'clients'
