-- One run of the rules for each state of the restated fact.
-- uses: restated_fact, card_owners, cleaned_blacklist
SELECT state AS report_dt, t.*, o.* EXCLUDE (card_num), terminal_city,
       (SELECT min(entry_dt) FROM cleaned_blacklist b WHERE b.passport_num = o.passport_num)
           AS first_listed
FROM restated_fact t
JOIN card_owners o ON o.card_num = t.card_num
LEFT JOIN dwh_dim_terminals ON terminal_id = terminal
