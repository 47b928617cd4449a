WITH successes AS (
    SELECT *,
           min(trans_id) OVER (PARTITION BY trans_date, card_num, oper_type, amt, terminal)
               AS kept_trans_id,
           CASE WHEN oper_type IN ('DEPOSIT', 'REFUND') THEN 'credit'
                WHEN oper_type IN ('PAYMENT', 'WITHDRAW', 'TRANSFER')
                    THEN if(amt < 0, 'credit', 'debit')
                ELSE 'unknown' END AS direction
    FROM dwh_fact_transactions
    WHERE oper_result = 'SUCCESS' AND trans_date IS NOT NULL AND card_num IS NOT NULL
      AND amt IS NOT NULL
)
SELECT trans_id, kept_trans_id, trans_date, card_num, oper_type, amt, terminal, direction,
       CASE direction WHEN 'debit' THEN abs(amt) WHEN 'credit' THEN 0 END AS overcharged_amt,
       CASE direction WHEN 'credit' THEN abs(amt) WHEN 'debit' THEN 0 END AS overcredited_amt
FROM successes
WHERE trans_id <> kept_trans_id
