-- uses: ticks
SELECT coin, hour_start, arg_max(dollars, tick_no) AS dollars, arg_max(price_value, tick_no) AS price_value,
       count(*) AS n_ticks, row_number() OVER (PARTITION BY coin ORDER BY hour_start) AS close_no
FROM ticks
GROUP BY coin, hour_start
