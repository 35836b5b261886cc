-- uses: ticks
WITH bars AS (
    SELECT coin, quote_day, arg_min(dollars, tick_no) AS open_price, max(dollars) AS high_price,
           min(dollars) AS low_price, arg_max(dollars, tick_no) AS close_price, count(*) AS n_ticks,
           last(cap_value ORDER BY tick_no)::DOUBLE AS market_cap,
           last(volume_value ORDER BY tick_no)::DOUBLE AS volume_24h
    FROM ticks
    GROUP BY coin, quote_day
)
SELECT own.*, own.close_price / earlier.close_price - 1 AS day_change
FROM bars own LEFT JOIN bars earlier ON earlier.coin = own.coin AND earlier.quote_day = own.quote_day - 1
