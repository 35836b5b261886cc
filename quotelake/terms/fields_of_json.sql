-- The ten quote fields of each `record` in `objects`; all null if the record is null.
SELECT *,
       record ->> 'Rank' AS coin_rank, record ->> 'Name' AS coin_name, record ->> 'Symbol' AS symbol,
       record ->> 'Price' AS price, record ->> 'Market Cap' AS market_cap, record ->> 'Volume' AS volume_24h,
       record ->> 'Change (1h)' AS change_1h, record ->> 'Change (24h)' AS change_24h,
       record ->> 'Change (7d)' AS change_7d, record ->> 'uuid' AS uuid
FROM objects
