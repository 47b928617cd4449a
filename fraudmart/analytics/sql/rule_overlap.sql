-- uses: rule_verdicts
SELECT trans_date::DATE AS event_day, array_to_string(event_types, '+') AS combination,
       count(*) AS transaction_count, count(DISTINCT card_num) AS card_count,
       coalesce(sum(amt) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(28, 2) AS success_amt
FROM rule_verdicts
WHERE len(event_types) > 0
GROUP BY event_day, combination
