-- One row for each day and terminal whose rows of that day agree.
-- uses: cleaned_terminals
SELECT *
FROM (SELECT DISTINCT * FROM cleaned_terminals WHERE terminal_id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY file_dt, terminal_id) = 1
