-- uses: cleaned_transactions
SELECT row_id, file_dt, trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal
FROM cleaned_transactions
WHERE is_valid
