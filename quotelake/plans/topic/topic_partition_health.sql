WITH counted AS (
    SELECT *, msg_offset - lag(msg_offset) OVER (PARTITION BY partition_id ORDER BY msg_offset) AS step,
           count(msg_key) OVER (PARTITION BY partition_id, msg_key) AS key_messages
    FROM quote_messages
)
SELECT partition_id, count(*) AS n_messages, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) FILTER (step > 1) AS n_holes,
       count(*) / avg(count(*)) OVER () AS load_ratio, count(*) - count(msg_key) AS n_keyless,
       decode(first(msg_key ORDER BY key_messages DESC, msg_key)) AS top_key, max(key_messages) AS top_key_messages
FROM counted
GROUP BY partition_id
