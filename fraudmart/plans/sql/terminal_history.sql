-- uses: agreed_terminals
SELECT terminal_id, file_dt AS valid_from, lead(file_dt) OVER in_order AS valid_until,
       (row_number() OVER in_order)::INT AS version_no,
       terminal_type, terminal_city, terminal_address
FROM (
    SELECT * FROM agreed_terminals
    QUALIFY [terminal_type, terminal_city, terminal_address] IS DISTINCT FROM
            lag([terminal_type, terminal_city, terminal_address])
                OVER (PARTITION BY terminal_id ORDER BY file_dt)
)
WINDOW in_order AS (PARTITION BY terminal_id ORDER BY file_dt)
