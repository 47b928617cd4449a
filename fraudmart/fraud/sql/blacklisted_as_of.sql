-- uses: owned_transactions, cleaned_blacklist
SELECT trans_id, trans_date, passport_num, min(entry_dt) AS first_listed,
       max(entry_dt) AS last_listed
FROM owned_transactions
JOIN cleaned_blacklist USING (passport_num)
WHERE entry_dt <= trans_date::DATE
GROUP BY ALL
