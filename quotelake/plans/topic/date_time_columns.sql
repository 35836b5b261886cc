-- uses: cleaned_messages
SELECT partition_id, msg_offset, uuid, dates, hours FROM cleaned_messages
