-- uses: hourly_closes
SELECT own.coin, own.hour_start, ln(own.dollars / earlier.dollars) AS log_return
FROM hourly_closes own
JOIN hourly_closes earlier ON earlier.coin = own.coin AND earlier.hour_start = own.hour_start - INTERVAL 1 HOUR
