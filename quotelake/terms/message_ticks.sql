-- uses: messages
SELECT *, row_number() OVER (PARTITION BY coin ORDER BY quote_time, uuid, price_value) AS tick_no
FROM (
    SELECT DISTINCT coin_rank, coin_name, symbol, price, market_cap, volume_24h, change_1h, change_24h, change_7d, uuid,
           quote_time, quote_day, coin, price_value, dollars
    FROM messages
    WHERE quote_time IS NOT NULL AND coin IS NOT NULL AND price_value > 0
)
