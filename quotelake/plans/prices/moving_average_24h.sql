-- uses: ticks
SELECT uuid, coin, quote_time, dollars AS price, count(*) OVER day AS n_ticks, avg(dollars) OVER day AS mean_price,
       min(dollars) OVER day AS low_price, max(dollars) OVER day AS high_price
FROM ticks
WINDOW day AS (PARTITION BY coin ORDER BY epoch_us(quote_time) RANGE 86399999999 PRECEDING)
