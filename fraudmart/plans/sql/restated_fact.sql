-- The fact before and after the delivery of 2024-03-28 is applied as a correction.
-- uses: matched_transactions
WITH chosen AS (
    SELECT trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal
    FROM matched_transactions
    WHERE file_dt = DATE '2024-03-28'
    QUALIFY row_number() OVER (
        PARTITION BY trans_id
        ORDER BY trans_date, card_num, oper_type, amt, oper_result, terminal) = 1
)
SELECT 'before' AS state, * FROM dwh_fact_transactions
UNION ALL SELECT 'after', * FROM dwh_fact_transactions ANTI JOIN chosen USING (trans_id)
UNION ALL SELECT 'after', * FROM chosen
