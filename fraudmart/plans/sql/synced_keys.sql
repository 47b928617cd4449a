-- Each extracted key, and its outcome if parents are merged first and must exist.
-- uses: extracted_keys, dimension_rows
WITH clients AS (
    SELECT record_key FROM dimension_rows WHERE source_table = 'clients'
    UNION
    SELECT record_key FROM extracted_keys WHERE source_table = 'clients' AND outcome = 'inserted'
), accounts AS (
    SELECT record_key FROM dimension_rows WHERE source_table = 'accounts'
    UNION
    SELECT record_key FROM extracted_keys
    WHERE source_table = 'accounts' AND outcome = 'inserted'
      AND (parent_key IS NULL OR parent_key IN (FROM clients))
)
SELECT source_table, record_key, attributes,
       CASE WHEN outcome IN ('conflict', 'too_long') OR parent_key IS NULL THEN outcome
            WHEN source_table = 'accounts' AND parent_key IN (FROM clients) THEN outcome
            WHEN source_table = 'cards' AND parent_key IN (FROM accounts) THEN outcome
            ELSE 'orphan' END AS outcome
FROM extracted_keys
