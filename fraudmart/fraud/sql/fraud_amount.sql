-- uses: rule_hits
SELECT trans_id, event_dt, passport, fio, phone, event_type
FROM rule_hits
WHERE event_type = 'amount'
