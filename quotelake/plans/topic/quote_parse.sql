-- uses: messages
SELECT partition_id, msg_offset,
       coin_rank, coin_name, symbol, price, market_cap, volume_24h, change_1h, change_24h, change_7d, uuid
FROM messages
