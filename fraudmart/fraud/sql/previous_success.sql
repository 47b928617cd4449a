SELECT trans_id, card_num, trans_date, terminal_city,
       lag(trans_date) OVER on_card AS prev_dt, lag(terminal_city) OVER on_card AS prev_city
FROM dwh_fact_transactions
LEFT JOIN dwh_dim_terminals ON terminal_id = terminal
WHERE oper_result = 'SUCCESS' AND card_num IS NOT NULL
WINDOW on_card AS (PARTITION BY card_num ORDER BY trans_date NULLS LAST, trans_id)
