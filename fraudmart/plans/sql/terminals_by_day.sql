-- Each known terminal's city after each loaded day.
-- uses: pending_days as loaded_days, agreed_terminals
SELECT day, terminal_id, last(terminal_city ORDER BY file_dt NULLS FIRST) AS terminal_city
FROM loaded_days
JOIN (
    SELECT terminal_id, terminal_city, NULL::DATE AS file_dt FROM dwh_dim_terminals
    UNION ALL
    SELECT terminal_id, terminal_city, file_dt FROM agreed_terminals
    WHERE NOT too_long AND file_dt IN (FROM loaded_days)
) ON coalesce(file_dt, day) <= day
GROUP BY day, terminal_id
