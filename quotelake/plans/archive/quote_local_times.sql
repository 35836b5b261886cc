-- uses: archive
SELECT DISTINCT uuid, quote_time, collector, strftime(quote_time + INTERVAL 7 HOUR, '%Y-%m-%d') AS dates,
       strftime(quote_time + INTERVAL 7 HOUR, '%H:%M:%S') AS hours
FROM archive
