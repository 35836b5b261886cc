-- Every message with the texts and values of its quote; `sent_at` is its time in UTC.
WITH objects AS (
    SELECT *, make_timestamp(epoch_us(msg_time)) AS sent_at, decode(msg_value, 'replace') AS body,
           CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS record
    FROM quote_messages
)
-- include: quotes_of_json
