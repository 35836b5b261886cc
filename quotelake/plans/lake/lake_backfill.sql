-- uses: lake_records, cleaned_inbox_records
SELECT coin_rank, coin_name, symbol, price, market_cap, volume_24h, change_1h, change_24h, change_7d, uuid,
       dates, hours, origin
FROM (
    SELECT *, 'lake' AS origin FROM lake_records
    UNION ALL BY NAME
    SELECT *, 'inbox' AS origin FROM cleaned_inbox_records ANTI JOIN lake_records USING (uuid)
    WHERE quote_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY file_id, pos) = 1
)
