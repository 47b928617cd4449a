-- uses: rule_hits
SELECT hit_trans_id, event_type, generate_subscripts(steps, 1)::INT AS step,
       unnest(steps, recursive := true)
FROM (
    SELECT trans_id AS hit_trans_id, event_type,
           if(event_type = 'city', [last_success, step], recent[-4:]) AS steps
    FROM rule_hits
    WHERE event_type IN ('city', 'amount')
)
