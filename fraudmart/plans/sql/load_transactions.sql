-- uses: matched_transactions
SELECT trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal, file_dt
FROM matched_transactions
WHERE trans_id NOT IN (SELECT trans_id FROM dwh_fact_transactions)
QUALIFY row_number() OVER (
    PARTITION BY trans_id
    ORDER BY file_dt, trans_date, card_num, oper_type, amt, oper_result, terminal) = 1
