-- Each timed transaction of each run, with its card's recent past and the rules that it breaks.
-- uses: stored_scoring_run as scoring_runs
WITH recalled AS (
    SELECT *,
           list(step) OVER (on_card ROWS 4 PRECEDING) AS recent,
           last_value(if(oper_result = 'SUCCESS', step, NULL) IGNORE NULLS)
               OVER (on_card ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_success
    FROM (SELECT *, struct_pack(trans_id, trans_date, amt, oper_result, terminal_city) AS step
          FROM scoring_runs WHERE trans_date IS NOT NULL)
    WINDOW on_card AS (PARTITION BY report_dt, card_num ORDER BY trans_date, trans_id)
), measured AS (
    -- falls[n]: the n-th transaction back is a reject above the amount that followed it.
    SELECT *,
           if(oper_result = 'SUCCESS' AND terminal_city <> last_success.terminal_city,
              trans_date - last_success.trans_date, NULL) AS city_gap,
           [coalesce(oper_result = 'SUCCESS' AND recent[-1 - n].oper_result = 'REJECT'
                     AND recent[-1 - n].amt > recent[-n].amt, false) FOR n IN [1, 2, 3, 4]] AS falls
    FROM recalled
)
SELECT *, list_filter([
    if(list_bool_and(falls[:3]) AND trans_date - recent[-4].trans_date <= INTERVAL 20 MINUTE,
       'amount', NULL),
    if(city_gap <= INTERVAL 60 MINUTE, 'city', NULL),
    if(trans_date::DATE > valid_to, 'contract', NULL),
    if(trans_date::DATE > passport_valid_to OR trans_date::DATE >= first_listed, 'passport', NULL)
], lambda name: name IS NOT NULL) AS event_types
FROM measured
