-- uses: ticks
SELECT * FROM ticks QUALIFY tick_no = max(tick_no) OVER (PARTITION BY coin, quote_day)
