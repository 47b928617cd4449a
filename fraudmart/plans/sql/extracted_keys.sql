-- Each extracted key, and its outcome if parents aren't checked.
-- uses: source_rows, dimension_rows
SELECT s.*,
       CASE WHEN s.versions > 1 THEN 'conflict' WHEN s.too_long THEN 'too_long'
            WHEN d.record_key IS NULL THEN 'inserted'
            WHEN s.attributes IS DISTINCT FROM d.attributes THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM (
    SELECT source_table, record_key, count(DISTINCT attributes) AS versions,
           first(attributes) AS attributes, first(parent_key) AS parent_key,
           bool_or(too_long) AS too_long
    FROM source_rows
    WHERE is_extracted AND record_key IS NOT NULL
    GROUP BY source_table, record_key
) s
LEFT JOIN dimension_rows d ON d.source_table = s.source_table AND d.record_key = s.record_key
