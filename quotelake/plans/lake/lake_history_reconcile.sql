-- uses: lake_records
WITH sides AS (
    SELECT side, uuid, count(*) AS copies, list_sort(list(DISTINCT
               [coin_rank, coin_name, symbol, price, market_cap, volume_24h, change_1h, change_24h, change_7d]
           )) AS variants
    FROM (SELECT *, 'lake' AS side FROM lake_records UNION ALL BY NAME SELECT *, 'history' AS side FROM history_rows)
    WHERE uuid IS NOT NULL
    GROUP BY side, uuid
)
SELECT uuid,
       CASE WHEN history.copies IS NULL THEN 'lake_only' WHEN lake.copies IS NULL THEN 'history_only'
            WHEN lake.variants IS DISTINCT FROM history.variants THEN 'values_differ'
            WHEN lake.copies != history.copies THEN 'copies_differ' END AS finding,
       coalesce(lake.copies, 0) AS lake_copies, coalesce(history.copies, 0) AS history_copies
FROM (FROM sides WHERE side = 'lake') lake FULL JOIN (FROM sides WHERE side = 'history') history USING (uuid)
WHERE finding IS NOT NULL
