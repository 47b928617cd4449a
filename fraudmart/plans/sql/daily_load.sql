-- uses: next_day as loaded_days, backfill
SELECT * FROM backfill
