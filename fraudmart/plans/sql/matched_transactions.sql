-- The valid delivered transactions whose card and terminal are in the stored dimensions.
-- uses: cleaned_transactions
SELECT * FROM cleaned_transactions
WHERE is_valid AND card_num IN (SELECT card_num FROM dwh_dim_cards)
  AND terminal IN (SELECT terminal_id FROM dwh_dim_terminals)
