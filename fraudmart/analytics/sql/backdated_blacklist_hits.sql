-- uses: owned_transactions, cleaned_blacklist
SELECT trans_id, trans_date, passport_num, min(file_dt) AS known_on,
       (known_on - trans_date::DATE)::INT AS days_unnoticed
FROM owned_transactions
JOIN cleaned_blacklist USING (passport_num)
WHERE entry_dt <= trans_date::DATE
GROUP BY trans_id, trans_date, passport_num
HAVING known_on > (SELECT min(file_dt) FROM feed_blacklist)
