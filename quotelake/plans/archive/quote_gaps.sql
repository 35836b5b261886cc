-- uses: ticks
SELECT own.coin, earlier.quote_time AS gap_start, own.quote_time AS gap_end,
       (epoch_us(own.quote_time) - epoch_us(earlier.quote_time)) / 1e6 AS gap_seconds,
       earlier.dollars AS price_before, own.dollars AS price_after
FROM ticks own JOIN ticks earlier ON earlier.coin = own.coin AND earlier.tick_no = own.tick_no - 1
WHERE gap_seconds > 7200
