-- One run part-way through the history, and one over all of it after clients changed.
-- uses: stored_scoring_run, scd1_clients, cleaned_blacklist
SELECT * REPLACE (TIMESTAMP '2024-03-15' AS report_dt)
FROM stored_scoring_run
WHERE trans_date < TIMESTAMP '2024-03-15'
UNION ALL BY NAME
SELECT TIMESTAMP '2024-03-30' AS report_dt, t.*, terminal_city, valid_to, passport_num,
       passport_valid_to, phone, concat_ws(' ', last_name, first_name, patronymic) AS fio,
       (SELECT min(entry_dt) FROM cleaned_blacklist b WHERE b.passport_num = c.passport_num)
           AS first_listed
FROM dwh_fact_transactions t
JOIN dwh_dim_cards USING (card_num)
JOIN dwh_dim_accounts USING (account_num)
JOIN scd1_clients c ON client_id = client
LEFT JOIN dwh_dim_terminals ON terminal_id = terminal
