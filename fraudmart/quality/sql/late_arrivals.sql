-- uses: cleaned_transactions
SELECT file_dt, trans_day, (file_dt - trans_day)::INT AS lag_days, count(*) AS row_count,
       count(DISTINCT card_num) AS card_count,
       count(*) / sum(count(*)) OVER (PARTITION BY file_dt) AS share
FROM (SELECT *, trans_date::DATE AS trans_day FROM cleaned_transactions)
WHERE trans_day IS NOT NULL
GROUP BY file_dt, trans_day
