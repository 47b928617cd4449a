-- uses: cleaned_transactions, card_owners, cleaned_blacklist
SELECT DISTINCT trans_id, trans_date AS event_dt, passport_num AS passport
FROM cleaned_transactions
JOIN card_owners USING (card_num)
JOIN cleaned_blacklist USING (passport_num)
WHERE is_valid AND entry_dt <= trans_date::DATE
