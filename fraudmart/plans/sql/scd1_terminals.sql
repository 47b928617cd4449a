-- uses: agreed_terminals
WITH states AS (
    SELECT * EXCLUDE (file_dt, too_long), (file_dt + 1)::TIMESTAMP AS load_dt
    FROM agreed_terminals WHERE NOT too_long
    UNION ALL BY NAME
    SELECT * FROM dwh_dim_terminals
), compared AS (
    SELECT *, row_number() OVER in_order > 1
              AND [terminal_type, terminal_city, terminal_address] IS DISTINCT FROM
                  lag([terminal_type, terminal_city, terminal_address]) OVER in_order AS changed
    FROM states
    WINDOW in_order AS (PARTITION BY terminal_id ORDER BY load_dt NULLS FIRST)
)
SELECT terminal_id,
       last(terminal_type ORDER BY load_dt NULLS FIRST) AS terminal_type,
       last(terminal_city ORDER BY load_dt NULLS FIRST) AS terminal_city,
       last(terminal_address ORDER BY load_dt NULLS FIRST) AS terminal_address,
       coalesce(min(create_dt), min(load_dt)) AS create_dt,
       coalesce(max(load_dt) FILTER (changed), min(update_dt)) AS update_dt
FROM compared
GROUP BY terminal_id
