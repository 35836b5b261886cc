-- uses: archive
WITH fields AS (
    SELECT coalesce(quote_day::VARCHAR, 'unknown') AS quote_day,
           unnest(['coin_rank', 'coin_name', 'symbol', 'price', 'market_cap', 'volume_24h',
                   'change_1h', 'change_24h', 'change_7d']) AS field_name,
           unnest([coin_rank, coin_name, symbol, price, market_cap, volume_24h, change_1h, change_24h, change_7d])
               AS text,
           unnest([rank_value::VARCHAR, name, coin] || amounts::VARCHAR[] || changes::VARCHAR[]) AS value
    FROM archive
)
SELECT quote_day, field_name, count(*) AS n_rows, count(*) FILTER (text IS NULL) AS n_null,
       count(*) FILTER (trim(text, ' ') IN ('', 'N/A')) AS n_missing,
       count(*) FILTER (trim(text, ' ') NOT IN ('', 'N/A') AND value IS NULL) AS n_unreadable, count(value) AS n_valid
FROM fields
GROUP BY ALL
