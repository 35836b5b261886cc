SELECT coin_rank AS msg_key,
       json_object('Rank', coin_rank, 'Name', coin_name, 'Symbol', symbol, 'Price', price, 'Market Cap', market_cap,
                   'Volume', volume_24h, 'Change (1h)', change_1h, 'Change (24h)', change_24h,
                   'Change (7d)', change_7d, 'uuid', uuid)::VARCHAR AS msg_value
FROM raw_quotes
