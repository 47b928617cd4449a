-- uses: rule_hits
SELECT terminal_city,
       (row_number() OVER (PARTITION BY terminal_city
                           ORDER BY flagged_cards DESC, flagged DESC, terminal))::INT AS position,
       terminal AS terminal_id, flagged_cards, flagged, transaction_count
FROM (
    SELECT terminal_city, terminal, count(DISTINCT card_num) AS flagged_cards,
           count(DISTINCT trans_id) AS flagged
    FROM rule_hits
    WHERE event_type IN ('city', 'amount') AND terminal_city IS NOT NULL
    GROUP BY ALL
)
JOIN (SELECT terminal, count(*) AS transaction_count FROM dwh_fact_transactions GROUP BY ALL)
    USING (terminal)
QUALIFY position <= 10
