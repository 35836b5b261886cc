-- The rows of `quotes` as the lake and the history table store them.
SELECT * REPLACE (regexp_replace(price, '[^a-zA-Z0-9 ]', ' ', 'g') AS price,
                  regexp_replace(market_cap, '[^a-zA-Z0-9 ]', ' ', 'g') AS market_cap,
                  regexp_replace(volume_24h, '[^a-zA-Z0-9 ]', ' ', 'g') AS volume_24h),
       strftime(quote_time, '%Y-%m-%d') AS dates, strftime(quote_time, '%H:%M:%S') AS hours,
       strftime(quote_time, '%Y-%m-%d %H:%M:%S') AS start_date, ' ' AS end_date, 'Y' AS is_current
FROM quotes
