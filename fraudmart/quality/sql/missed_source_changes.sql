-- uses: source_rows as offered_rows, dimension_rows
SELECT source_table, record_key,
       CASE WHEN count(s.attributes) = 0 THEN 'deleted'
            WHEN count(d.attributes) = 0 THEN 'never_loaded' ELSE 'stale' END AS problem,
       count(s.attributes) AS source_rows
FROM offered_rows s
FULL JOIN dimension_rows d USING (source_table, record_key)
WHERE record_key IS NOT NULL
GROUP BY source_table, record_key
HAVING count(*) FILTER (is_extracted OR s.attributes IS NOT DISTINCT FROM d.attributes) = 0
