-- uses: rule_hits
SELECT trans_id, event_type, card_num, event_dt
FROM rule_hits
WHERE event_type IN ('city', 'amount')
