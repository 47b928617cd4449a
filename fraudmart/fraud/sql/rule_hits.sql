-- One row for each run, transaction and rule that it breaks.
-- uses: rule_verdicts
SELECT *, trans_date AS event_dt, passport_num AS passport, unnest(event_types) AS event_type
FROM rule_verdicts
