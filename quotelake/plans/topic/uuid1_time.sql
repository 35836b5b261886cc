-- uses: messages
SELECT partition_id, msg_offset, uuid, quote_time FROM messages
