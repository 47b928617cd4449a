-- uses: rule_hits
SELECT event_dt, passport, fio, phone, event_type, report_dt
FROM rule_hits
WHERE passport IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY event_dt, passport, event_type ORDER BY report_dt, trans_id) = 1
