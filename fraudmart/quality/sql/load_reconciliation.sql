-- uses: load_transactions
SELECT file_dt, received, received - valid AS quarantined, valid - matches AS unmatched,
       matches - coalesce(added, 0) AS repeated, coalesce(added, 0) AS loaded,
       coalesce(total, 0)::DECIMAL(28, 2) AS loaded_amt
FROM (
    SELECT file_dt, count(*) AS received, count(*) FILTER (is_valid) AS valid,
           count(*) FILTER (row_id IN (SELECT row_id FROM matched_transactions)) AS matches
    FROM cleaned_transactions
    GROUP BY file_dt
)
LEFT JOIN (SELECT file_dt, count(*) AS added, sum(amt) AS total FROM load_transactions GROUP BY ALL)
    USING (file_dt)
