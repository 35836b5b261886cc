-- uses: ticks
SELECT quote_day, if(change > 0, 'gainer', 'loser') AS side,
       (row_number() OVER (PARTITION BY quote_day, side ORDER BY abs(change) DESC, coin))::INT AS place,
       coin, change::VARCHAR::DOUBLE AS change_24h, price
FROM (
    SELECT quote_day, coin, arg_max(change_24h_value, tick_no) AS change, arg_max(dollars, tick_no) AS price
    FROM ticks WHERE change_24h_value IS NOT NULL GROUP BY ALL
)
WHERE change != 0
QUALIFY place <= 10
