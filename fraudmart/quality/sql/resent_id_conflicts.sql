-- uses: cleaned_transactions
SELECT trans_id, count(*) AS deliveries,
       count(DISTINCT (trans_date, card_num, oper_type, amt, oper_result, terminal)) AS versions,
       bool_or(row_id IS NULL) AS is_stored, min(amt) AS min_amt, max(amt) AS max_amt
FROM (FROM cleaned_transactions WHERE is_valid UNION ALL BY NAME FROM dwh_fact_transactions)
GROUP BY trans_id
HAVING versions > 1
