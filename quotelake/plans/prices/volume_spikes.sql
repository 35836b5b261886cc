-- uses: ticks
WITH volumes AS (SELECT coin, quote_day, arg_max(volume_value, tick_no) AS volume FROM ticks GROUP BY ALL)
SELECT own.coin, own.quote_day, own.volume::DOUBLE AS volume_24h, median(earlier.volume::DOUBLE) AS baseline_volume,
       count(earlier.volume)::INT AS n_days, volume_24h / baseline_volume AS spike_ratio
FROM volumes own JOIN volumes earlier ON earlier.coin = own.coin AND own.quote_day - earlier.quote_day BETWEEN 1 AND 7
GROUP BY own.coin, own.quote_day, own.volume
HAVING n_days >= 3 AND baseline_volume > 0
   AND own.volume >= quantile_disc(earlier.volume, 0.5) - quantile_disc(-earlier.volume, 0.5)
