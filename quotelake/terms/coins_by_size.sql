-- uses: ticks
SELECT coin, row_number() OVER (ORDER BY arg_max(cap_value, tick_no) DESC, coin) AS place
FROM ticks
WHERE cap_value > 0
GROUP BY coin
