-- Every delivered terminal row, stripped, and whether it is too wide to store.
SELECT *,
       coalesce(length(terminal_id) > 32 OR length(terminal_type) > 32
                OR length(terminal_city) > 64 OR length(terminal_address) > 256, false) AS too_long
FROM (
    SELECT
        file_dt,
        nullif(regexp_replace(terminal_id, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '')
            AS terminal_id,
        nullif(regexp_replace(terminal_type, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '')
            AS terminal_type,
        nullif(regexp_replace(terminal_city, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '')
            AS terminal_city,
        nullif(regexp_replace(terminal_address, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '')
            AS terminal_address
    FROM feed_terminals
)
