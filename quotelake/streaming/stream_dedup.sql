-- uses: messages
SELECT DISTINCT coin_rank, coin_name, symbol, price, market_cap, volume_24h, change_1h, change_24h, change_7d, uuid,
       quote_time
FROM messages
WHERE quote_time IS NOT NULL
