-- Each card that leads through an account to a client.
SELECT card_num, client_id, valid_to, passport_num, passport_valid_to,
       concat_ws(' ', last_name, first_name, patronymic) AS fio, phone
FROM dwh_dim_cards
JOIN dwh_dim_accounts USING (account_num)
JOIN dwh_dim_clients ON client_id = client
