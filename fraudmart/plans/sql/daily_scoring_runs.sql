-- For each loaded day, all transactions so far with the owners, cities and listings of that day.
-- uses: backfill_restart, scd1_accounts, scd1_clients, cleaned_blacklist
SELECT (day + 1)::TIMESTAMP AS report_dt, t.*, client_id, valid_to, passport_num,
       passport_valid_to, phone, concat_ws(' ', last_name, first_name, patronymic) AS fio,
       (SELECT terminal_city FROM terminals_by_day m
        WHERE m.day = d.day AND m.terminal_id = t.terminal) AS terminal_city,
       (SELECT min(entry_dt) FROM cleaned_blacklist b
        WHERE b.passport_num = o.passport_num AND length(b.passport_num) <= 32
          AND b.file_dt <= d.day AND b.file_dt IN (FROM loaded_days)) AS first_listed
FROM loaded_days d
JOIN backfill_restart t ON coalesce(t.file_dt, day) <= day
JOIN known_cards c ON c.card_num = t.card_num
JOIN scd1_accounts a ON a.account_num = c.account_num
JOIN scd1_clients o ON o.client_id = a.client
