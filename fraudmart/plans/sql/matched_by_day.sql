-- The valid transactions of the loaded days whose card and terminal are known by their own day.
-- uses: synced_keys as judged_keys, scd1_cards as known_cards
-- uses: cleaned_transactions, terminals_by_day
SELECT t.*
FROM cleaned_transactions t
JOIN terminals_by_day ON day = file_dt AND terminal_id = terminal
WHERE is_valid AND card_num IN (SELECT card_num FROM known_cards)
