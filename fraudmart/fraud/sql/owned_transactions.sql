-- Each stored transaction that has an owner, with the owner and its city.
-- uses: card_owners
SELECT * EXCLUDE (terminal_id)
FROM dwh_fact_transactions
JOIN card_owners USING (card_num)
LEFT JOIN (SELECT terminal_id, terminal_city FROM dwh_dim_terminals) ON terminal_id = terminal
