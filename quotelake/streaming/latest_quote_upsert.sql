-- uses: messages
SELECT coin, uuid, quote_time, rank_value AS coin_rank, price_value AS price, cap_value AS market_cap,
       volume_value AS volume_24h, change_24h_value AS change_24h
FROM messages
WHERE quote_time IS NOT NULL AND coin IS NOT NULL AND price_value > 0
QUALIFY row_number() OVER (
    PARTITION BY coin ORDER BY quote_time DESC, uuid DESC, price_value DESC, partition_id DESC, msg_offset DESC
) = 1
