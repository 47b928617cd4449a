-- The days that all three feeds have and that aren't loaded yet.
SELECT file_dt AS day FROM feed_transactions WHERE file_dt <> DATE '2024-03-28'
INTERSECT SELECT file_dt FROM feed_terminals
INTERSECT SELECT file_dt FROM feed_blacklist
