-- uses: messages
SELECT uuid, count(*) AS n_messages, count(DISTINCT partition_id) AS n_partitions,
       count(DISTINCT [coin_rank, coin_name, symbol, price, market_cap, volume_24h, change_1h, change_24h, change_7d])
           AS n_variants,
       min(sent_at) AS first_sent, max(sent_at) AS last_sent,
       first(partition_id ORDER BY sent_at, partition_id, msg_offset) AS first_partition,
       first(msg_offset ORDER BY sent_at, partition_id, msg_offset) AS first_offset
FROM messages
WHERE quote_time IS NOT NULL
GROUP BY uuid
HAVING count(*) > 1
