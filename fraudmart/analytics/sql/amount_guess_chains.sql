WITH compared AS (
    SELECT *, coalesce(lag(oper_result) OVER on_card = 'REJECT' AND amt < lag(amt) OVER on_card
                       AND trans_date - lag(trans_date) OVER on_card <= INTERVAL 20 MINUTE,
                       false) AS undercuts
    FROM dwh_fact_transactions
    WHERE card_num IS NOT NULL AND trans_date IS NOT NULL
    WINDOW on_card AS (PARTITION BY card_num ORDER BY trans_date, trans_id)
), numbered AS (
    SELECT *, count(*) FILTER (NOT undercuts) OVER on_card AS chain,
           lead(if(undercuts AND oper_result = 'SUCCESS', trans_id, NULL)) OVER on_card AS success
    FROM compared
    WINDOW on_card AS (PARTITION BY card_num ORDER BY trans_date, trans_id)
)
SELECT card_num, arg_max(trans_id, amt) AS first_trans_id, min(trans_date) AS started_at,
       max(trans_date) AS ended_at, count(*) AS rejects, max(amt) AS first_amt,
       min(amt) AS last_amt, max(success) AS success_id
FROM numbered
WHERE oper_result = 'REJECT'
GROUP BY card_num, chain
HAVING count(*) >= 3
