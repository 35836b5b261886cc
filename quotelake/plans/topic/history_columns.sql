-- uses: cleaned_messages
SELECT partition_id, msg_offset, uuid, start_date, end_date, is_current FROM cleaned_messages
