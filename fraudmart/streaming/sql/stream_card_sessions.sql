WITH gaps AS (
    SELECT *, trans_date - lag(trans_date) OVER (PARTITION BY card_num ORDER BY trans_date) AS gap
    FROM dwh_fact_transactions
    WHERE card_num IS NOT NULL AND trans_date IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 20 MINUTE)
                  OVER (PARTITION BY card_num ORDER BY trans_date) AS session_no
    FROM gaps
)
SELECT card_num, min(trans_date) AS session_start, max(trans_date) AS session_end,
       count(*) AS attempts, count(*) FILTER (oper_result = 'REJECT') AS rejects
FROM numbered
GROUP BY card_num, session_no
