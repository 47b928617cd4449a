SELECT trans_id, card_num,
       times[-1] AS dt_1, times[-2] AS dt_2, times[-3] AS dt_3,
       amounts[-1] AS amt_1, amounts[-2] AS amt_2, amounts[-3] AS amt_3,
       results[-1] AS res_1, results[-2] AS res_2, results[-3] AS res_3
FROM (
    SELECT trans_id, card_num, list(trans_date) OVER earlier AS times,
           list(amt) OVER earlier AS amounts, list(oper_result) OVER earlier AS results
    FROM dwh_fact_transactions
    WHERE card_num IS NOT NULL
    WINDOW earlier AS (PARTITION BY card_num ORDER BY trans_date NULLS LAST, trans_id
                       ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
)
