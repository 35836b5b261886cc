-- uses: archive
SELECT DISTINCT uuid, quote_time, quote_day, coin, name AS coin_name, rank_value AS coin_rank, price_value AS price,
       cap_value AS market_cap, volume_value AS volume_24h, change_1h_value AS change_1h,
       change_24h_value AS change_24h, change_7d_value AS change_7d
FROM archive
WHERE quote_time IS NOT NULL
