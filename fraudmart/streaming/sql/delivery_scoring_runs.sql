-- For each delivered day, all transactions so far against the stored dimensions and all listings.
-- uses: grown_fact, card_owners, cleaned_blacklist
SELECT (day + 1)::TIMESTAMP AS report_dt, t.*, o.* EXCLUDE (card_num), terminal_city,
       (SELECT min(entry_dt) FROM cleaned_blacklist b WHERE b.passport_num = o.passport_num)
           AS first_listed
FROM (SELECT DISTINCT file_dt AS day FROM feed_transactions)
JOIN grown_fact t ON coalesce(file_dt, day) <= day
JOIN card_owners o USING (card_num)
LEFT JOIN dwh_dim_terminals ON terminal_id = terminal
