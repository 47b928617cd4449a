-- uses: load_transactions
SELECT * FROM load_transactions
