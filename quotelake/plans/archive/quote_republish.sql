-- uses: archive
SELECT uuid, coin AS msg_key, row_number() OVER (PARTITION BY coin ORDER BY quote_time, uuid) AS send_order,
       json_object('Rank', coin_rank, 'Name', coin_name, 'Symbol', symbol, 'Price', price, 'Market Cap', market_cap,
                   'Volume', volume_24h, 'Change (1h)', change_1h, 'Change (24h)', change_24h,
                   'Change (7d)', change_7d, 'uuid', uuid)::VARCHAR AS msg_value,
       coin_name
FROM (SELECT DISTINCT * FROM archive WHERE quote_time IS NOT NULL AND coin IS NOT NULL)
