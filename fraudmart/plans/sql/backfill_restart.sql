-- uses: matched_by_day as matched_transactions, grown_fact
SELECT * FROM grown_fact
