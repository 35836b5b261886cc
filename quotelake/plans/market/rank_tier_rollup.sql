-- uses: closing_ticks
SELECT coalesce(day::VARCHAR, 'all') AS quote_day, coalesce(band, 'all') AS tier, count(*) AS n_closes,
       count(DISTINCT coin) AS n_coins, sum(volume_value)::DOUBLE AS total_volume, avg(cap_value) AS mean_market_cap,
       sum(weight * change_24h_value) / sum(weight) AS weighted_change
FROM (
    SELECT *, quote_day AS day,
           CASE WHEN rank_value <= 20 THEN 'top20' WHEN rank_value <= 1000 THEN 'mid'
                WHEN rank_value > 1000 THEN 'small' ELSE 'unranked' END AS band,
           CASE WHEN cap_value > 0 AND change_24h_value IS NOT NULL THEN cap_value::DOUBLE END AS weight
    FROM closing_ticks
)
GROUP BY CUBE (day, band)
HAVING count(*) > 0
