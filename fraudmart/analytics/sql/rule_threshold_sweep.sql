-- uses: rule_verdicts
SELECT 'city' AS event_type, 0 AS rejects, max_minutes, count(trans_id) AS hits,
       count(DISTINCT card_num) AS card_count
FROM unnest([15, 30, 60, 120, 240]) AS limits(max_minutes)
LEFT JOIN rule_verdicts ON city_gap <= to_minutes(max_minutes)
GROUP BY max_minutes
UNION ALL
SELECT 'amount', rejects, max_minutes, count(trans_id), count(DISTINCT card_num)
FROM (SELECT rejects, unnest([5, 10, 20, 60]) AS max_minutes FROM unnest([2, 3, 4]) AS n(rejects))
LEFT JOIN (SELECT trans_id, card_num, trans_date, recent, falls FROM rule_verdicts WHERE falls[1])
    ON list_bool_and(falls[:rejects])
    AND trans_date - recent[-1 - rejects].trans_date <= to_minutes(max_minutes)
GROUP BY rejects, max_minutes
