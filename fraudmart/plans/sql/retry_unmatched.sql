-- uses: synced_keys as judged_keys, scd1_cards, scd1_terminals, grown_fact
SELECT trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal, file_dt
FROM cleaned_transactions
WHERE is_valid AND trans_id NOT IN (SELECT trans_id FROM grown_fact)
  AND card_num IN (SELECT card_num FROM scd1_cards)
  AND terminal IN (SELECT terminal_id FROM scd1_terminals)
QUALIFY row_number() OVER (
    PARTITION BY trans_id
    ORDER BY file_dt, trans_date, card_num, oper_type, amt, oper_result, terminal) = 1
