-- uses: message_ticks, ticks
SELECT coin, quote_day, if(price_value > high, 'high', 'low') AS side,
       if(side = 'high', max(high), min(low))::VARCHAR::DOUBLE AS archive_price, min(quote_time) AS first_time,
       if(side = 'high', max(dollars), min(dollars)) AS extreme_price, count(*) AS n_ticks
FROM message_ticks
JOIN (SELECT coin, min(price_value) AS low, max(price_value) AS high FROM ticks GROUP BY coin) USING (coin)
WHERE price_value NOT BETWEEN low AND high
GROUP BY coin, quote_day, side
