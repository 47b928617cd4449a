-- uses: source_rows, dimension_rows
SELECT record_key AS client_id,
       CASE WHEN versions > 1 THEN 'conflict' WHEN old IS NULL THEN 'new'
            WHEN new IS NULL THEN 'absent' WHEN old IS DISTINCT FROM new THEN 'changed'
            ELSE 'unchanged' END AS change_kind,
       CASE WHEN change_kind = 'changed' THEN concat_ws(',',
           if(old[4] IS DISTINCT FROM new[4], 'date_of_birth', NULL),
           if(old[2] IS DISTINCT FROM new[2], 'first_name', NULL),
           if(old[1] IS DISTINCT FROM new[1], 'last_name', NULL),
           if(old[5] IS DISTINCT FROM new[5], 'passport_num', NULL),
           if(old[6] IS DISTINCT FROM new[6], 'passport_valid_to', NULL),
           if(old[3] IS DISTINCT FROM new[3], 'patronymic', NULL),
           if(old[7] IS DISTINCT FROM new[7], 'phone', NULL)) END AS changed_columns
FROM (SELECT record_key, count(DISTINCT attributes) AS versions, first(attributes) AS new
      FROM source_rows WHERE source_table = 'clients' AND record_key IS NOT NULL GROUP BY ALL)
FULL JOIN (SELECT record_key, attributes AS old FROM dimension_rows WHERE source_table = 'clients')
    USING (record_key)
