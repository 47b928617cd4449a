-- The day after the last one that is loaded.
SELECT DATE '2024-03-29' AS day
