-- uses: message_ticks
SELECT coin, time_bucket(INTERVAL 15 MINUTE, quote_time) - to_minutes(back) AS window_start,
       min(dollars) AS low_price, max(dollars) AS high_price, max(dollars) / min(dollars) - 1 AS swing
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM message_ticks)
GROUP BY ALL
HAVING 100 * max(price_value) >= 102 * min(price_value)
