-- Every delivered blacklist row, stripped.
SELECT file_dt, entry_dt,
       nullif(regexp_replace(passport, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '')
           AS passport_num
FROM feed_blacklist
