-- One run of the rules: the stored transactions against every delivered blacklist.
-- uses: owned_transactions, cleaned_blacklist
SELECT TIMESTAMP '2024-03-29' AS report_dt, *,
       (SELECT min(entry_dt) FROM cleaned_blacklist b WHERE b.passport_num = t.passport_num)
           AS first_listed
FROM owned_transactions t
