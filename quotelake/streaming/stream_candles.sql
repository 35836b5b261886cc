-- uses: message_ticks
SELECT coin, time_bucket(INTERVAL 5 MINUTE, quote_time) AS window_start,
       arg_min(dollars, tick_no) AS open_price, max(dollars) AS high_price, min(dollars) AS low_price,
       arg_max(dollars, tick_no) AS close_price, count(*) AS n_ticks
FROM message_ticks
GROUP BY ALL
