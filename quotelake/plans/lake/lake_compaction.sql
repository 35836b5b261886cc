-- uses: lake_records
SELECT coin_rank, coin_name, symbol, price, market_cap, volume_24h, change_1h, change_24h, change_7d, uuid,
       quote_day, count(*) AS n_copies
FROM lake_records
GROUP BY ALL
