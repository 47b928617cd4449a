SELECT trans_id, card_num, count(*) OVER last_hour AS attempts_1h,
       coalesce(sum(amt) FILTER (oper_result = 'SUCCESS') OVER last_hour, 0)::DECIMAL(28, 2)
           AS success_amt_1h,
       count(*) FILTER (oper_result = 'REJECT') OVER last_minutes AS rejects_20m
FROM dwh_fact_transactions
WHERE card_num IS NOT NULL AND trans_date IS NOT NULL
WINDOW last_hour AS (PARTITION BY card_num ORDER BY trans_date RANGE INTERVAL 1 HOUR PRECEDING),
       last_minutes AS (PARTITION BY card_num ORDER BY trans_date
                        RANGE INTERVAL 20 MINUTE PRECEDING)
