-- uses: inbox_records, messages
SELECT file_id, pos, own.uuid, count(sent_at) > 0 AS is_confirmed, min(sent_at) AS confirmed_at,
       min(epoch_us(sent_at) - epoch_us(modified_at)) / 1e6 AS delay_seconds
FROM inbox_records own
LEFT JOIN messages ON messages.uuid = own.uuid AND sent_at BETWEEN modified_at AND modified_at + INTERVAL 600 SECOND
WHERE own.quote_time IS NOT NULL
GROUP BY ALL
