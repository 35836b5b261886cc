-- uses: cleaned_messages
SELECT partition_id, msg_offset, price, market_cap, volume_24h FROM cleaned_messages
