SELECT card_num, c.account_num, valid_to, client_id, passport_num, passport_valid_to, phone,
       greatest(coalesce(c.update_dt, c.create_dt), coalesce(a.update_dt, a.create_dt),
                coalesce(o.update_dt, o.create_dt)) AS changed_at
FROM dwh_dim_cards c
LEFT JOIN dwh_dim_accounts a ON a.account_num = c.account_num
LEFT JOIN dwh_dim_clients o ON client_id = client
WHERE changed_at > TIMESTAMP '2024-03-15 01:00:00'
