-- The stored transactions and the appended ones, which have the day that added them.
-- uses: load_transactions
SELECT * FROM dwh_fact_transactions UNION ALL BY NAME SELECT * FROM load_transactions
