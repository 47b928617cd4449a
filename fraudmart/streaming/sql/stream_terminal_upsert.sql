-- uses: scd1_terminals
SELECT * FROM scd1_terminals
