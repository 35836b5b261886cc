-- The history rows that have a coin, a start and a uuid, copies included.
SELECT *, nullif(nullif(trim(symbol, ' '), ''), 'N/A') AS coin
FROM history_rows
WHERE coin IS NOT NULL AND start_date IS NOT NULL AND uuid IS NOT NULL
