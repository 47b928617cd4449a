-- uses: owned_transactions
SELECT trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal, terminal_city,
       valid_to, passport_num, passport_valid_to, fio, phone
FROM owned_transactions
