-- uses: inbox_records
SELECT file_id, pos, coin_rank AS msg_key, record::VARCHAR AS msg_value, uuid, symbol, price
FROM inbox_records
