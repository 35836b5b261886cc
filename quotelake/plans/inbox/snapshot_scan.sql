-- uses: inbox_records
SELECT file_id, folder, file_name, pos,
       row_number() OVER (PARTITION BY folder ORDER BY file_name, file_id, pos) AS send_order,
       coin_rank, coin_name, symbol, price, market_cap, volume_24h, change_1h, change_24h, change_7d, uuid
FROM inbox_records
