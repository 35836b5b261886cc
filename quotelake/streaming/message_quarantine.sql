-- uses: messages
SELECT partition_id, msg_offset, sent_at AS msg_time,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN record IS NULL THEN 'malformed'
            WHEN quote_time IS NULL THEN 'no_time'
            WHEN coin IS NULL THEN 'no_coin'
            WHEN coalesce(price_value, 0) = 0 THEN 'no_price' END AS reason,
       coalesce(octet_length(msg_value), 0) AS value_bytes
FROM messages
WHERE reason IS NOT NULL
