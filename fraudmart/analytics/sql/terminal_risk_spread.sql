-- uses: rule_hits
WITH RECURSIVE seeds AS (
    SELECT card_num, 1 / count(*) OVER () AS base
    FROM rule_hits WHERE event_type = 'amount' GROUP BY card_num
), edges AS (
    SELECT card_num, terminal, coalesce(base, 0) AS base,
           count(*) OVER (PARTITION BY card_num) AS terminal_count,
           count(*) OVER (PARTITION BY terminal) AS card_count
    FROM (SELECT DISTINCT card_num, terminal FROM dwh_fact_transactions
          WHERE card_num IS NOT NULL AND terminal IS NOT NULL)
    LEFT JOIN seeds USING (card_num)
), risks(iteration, terminal, risk) AS (
    SELECT 1, terminal, sum(base / terminal_count) FROM edges GROUP BY terminal
    UNION ALL
    SELECT iteration + 1, terminal, sum((0.15 * base + 0.85 * inflow) / terminal_count)
    FROM (SELECT iteration, card_num, sum(risk / card_count) AS inflow
          FROM risks JOIN edges USING (terminal) WHERE iteration < 10 GROUP BY ALL)
    JOIN edges USING (card_num)
    GROUP BY iteration, terminal
)
SELECT DISTINCT terminal, card_count, risk FROM risks JOIN edges USING (terminal)
WHERE iteration = 10
