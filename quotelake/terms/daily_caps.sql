-- uses: ticks
SELECT quote_day, coin, arg_max(cap_value, tick_no)::VARCHAR::DOUBLE AS market_cap
FROM ticks
WHERE cap_value > 0
GROUP BY ALL
