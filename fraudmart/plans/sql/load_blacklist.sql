-- uses: cleaned_blacklist
SELECT passport_num, entry_dt, min(file_dt) AS file_dt
FROM cleaned_blacklist
WHERE entry_dt IS NOT NULL AND length(passport_num) <= 32
GROUP BY passport_num, entry_dt
