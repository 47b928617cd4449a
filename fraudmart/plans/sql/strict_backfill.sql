-- uses: strict_statuses
WITH loaded AS (SELECT file_dt FROM strict_statuses WHERE status = 'loaded'), added AS (
    SELECT min(file_dt) AS file_dt
    FROM cleaned_transactions t
    WHERE file_dt IN (FROM loaded) AND card_num IN (SELECT card_num FROM dwh_dim_cards)
      AND trans_id NOT IN (SELECT trans_id FROM dwh_fact_transactions)
      AND (terminal IN (SELECT terminal_id FROM dwh_dim_terminals)
           OR terminal IN (SELECT terminal_id FROM cleaned_terminals m
                           WHERE m.file_dt <= t.file_dt AND m.file_dt IN (FROM loaded)))
    GROUP BY trans_id
)
SELECT *, (SELECT count(*) FROM added a WHERE a.file_dt = s.file_dt) AS added
FROM strict_statuses s
