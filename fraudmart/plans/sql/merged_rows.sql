-- The three owner dimensions after the inserted and updated keys are merged on 2024-03-30.
-- uses: extracted_keys as judged_keys, dimension_rows
SELECT source_table, record_key, coalesce(k.attributes, d.attributes) AS attributes,
       coalesce(d.create_dt, TIMESTAMP '2024-03-30') AS create_dt,
       CASE WHEN k.outcome = 'updated' THEN TIMESTAMP '2024-03-30' ELSE d.update_dt END AS update_dt
FROM dimension_rows d
FULL JOIN (FROM judged_keys WHERE outcome IN ('inserted', 'updated')) k
    USING (source_table, record_key)
