-- uses: cleaned_transactions, cleaned_terminals
SELECT row_id, file_dt, transaction_id, card_num, terminal,
       CASE WHEN has_card THEN 'terminal' WHEN has_terminal THEN 'card' ELSE 'both' END AS reason,
       coalesce((has_card OR card_num IN (SELECT card_num FROM src_cards))
                AND (has_terminal OR terminal IN (SELECT terminal_id FROM cleaned_terminals)),
                false) AS retryable
FROM (
    SELECT *, card_num IN (SELECT card_num FROM dwh_dim_cards) AS has_card,
           terminal IN (SELECT terminal_id FROM dwh_dim_terminals) AS has_terminal
    FROM cleaned_transactions
)
WHERE (has_card AND has_terminal) IS NOT TRUE
