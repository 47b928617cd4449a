-- uses: rule_hits
SELECT ['day_city', 'day', 'city', 'all'][grouping(trans_day, terminal_city) + 1] AS grain,
       trans_day, terminal_city, count(*) AS transaction_count,
       coalesce(sum(amt) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(28, 2) AS success_amt,
       count(*) FILTER (is_hit) AS flagged, flagged / transaction_count AS fraud_rate
FROM (
    SELECT *, trans_date::DATE AS trans_day, trans_id IN (SELECT trans_id FROM rule_hits) AS is_hit
    FROM dwh_fact_transactions LEFT JOIN dwh_dim_terminals ON terminal_id = terminal
    WHERE trans_date IS NOT NULL
)
GROUP BY CUBE (trans_day, terminal_city)
HAVING count(*) > 0
