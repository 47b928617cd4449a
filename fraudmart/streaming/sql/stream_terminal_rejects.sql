SELECT terminal, window_start, count(*) AS attempts,
       count(*) FILTER (oper_result = 'REJECT') AS rejects,
       coalesce(sum(amt) FILTER (oper_result = 'REJECT'), 0)::DECIMAL(28, 2) AS rejected_amt
FROM (
    SELECT *, time_bucket(INTERVAL 20 MINUTE, trans_date) - to_minutes(unnest([0, 20, 40]))
                  AS window_start
    FROM dwh_fact_transactions
    WHERE trans_date IS NOT NULL AND terminal IS NOT NULL
)
GROUP BY terminal, window_start
HAVING rejects >= 3
