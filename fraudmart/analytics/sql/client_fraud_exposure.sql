-- uses: rule_verdicts
SELECT client_id,
       count(*) FILTER ('passport' IN event_types) AS passport_hits,
       count(*) FILTER ('contract' IN event_types) AS contract_hits,
       count(*) FILTER ('city' IN event_types) AS city_hits,
       count(*) FILTER ('amount' IN event_types) AS amount_hits,
       count(*) AS flagged, count(DISTINCT card_num) AS card_count,
       coalesce(sum(amt) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(28, 2) AS exposure,
       min(trans_date) AS first_event, max(trans_date) AS last_event
FROM rule_verdicts
WHERE len(event_types) > 0
GROUP BY client_id
