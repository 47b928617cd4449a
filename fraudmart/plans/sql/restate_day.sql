-- uses: restated_scoring_runs as scoring_runs, rule_verdicts
WITH judged AS (
    SELECT t.*,
           (t.trans_date, t.card_num, t.oper_type, t.amt, t.oper_result, t.terminal) AS content,
           nullif(array_to_string(event_types, '+'), '') AS rules
    FROM restated_fact t
    LEFT JOIN rule_verdicts v ON v.state = t.state AND v.trans_id = t.trans_id
)
SELECT a.trans_id,
       CASE WHEN b.trans_id IS NULL THEN 'added'
            WHEN a.content IS DISTINCT FROM b.content THEN 'corrected'
            WHEN a.rules IS DISTINCT FROM b.rules THEN 'rescored' END AS effect,
       a.card_num, a.trans_date, b.amt AS amt_before, a.amt AS amt_after,
       b.rules AS rules_before, a.rules AS rules_after
FROM (FROM judged WHERE state = 'after') a
LEFT JOIN (FROM judged WHERE state = 'before') b ON b.trans_id = a.trans_id
WHERE effect IS NOT NULL
