-- uses: owned_transactions, scd1_terminals
SELECT trans_id, card_num, trans_date AS event_dt, if(new_differs, 'gained', 'lost') AS effect
FROM (
    SELECT t.*, trans_date - lag(trans_date) OVER on_card AS gap,
           coalesce(t.terminal_city <> lag(t.terminal_city) OVER on_card, false) AS old_differs,
           coalesce(m.terminal_city <> lag(m.terminal_city) OVER on_card, false) AS new_differs
    FROM owned_transactions t LEFT JOIN scd1_terminals m ON terminal_id = terminal
    WHERE oper_result = 'SUCCESS' AND trans_date IS NOT NULL
    WINDOW on_card AS (PARTITION BY card_num ORDER BY trans_date, trans_id)
)
WHERE gap <= INTERVAL 60 MINUTE AND old_differs <> new_differs
