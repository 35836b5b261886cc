-- uses: archive
-- The distinct archived quotes with a time, a coin and a price above zero, numbered in order per coin.
SELECT *, date_trunc('hour', quote_time) AS hour_start,
       row_number() OVER (PARTITION BY coin ORDER BY quote_time, uuid) AS tick_no
FROM (SELECT DISTINCT * FROM archive WHERE quote_time IS NOT NULL AND coin IS NOT NULL AND price_value > 0)
