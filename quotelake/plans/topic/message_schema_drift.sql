-- uses: messages
SELECT key AS json_key,
       CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS n_messages, min(sent_at) AS first_seen, max(sent_at) AS last_seen,
       CASE WHEN key NOT IN ('Rank', 'Name', 'Symbol', 'Price', 'Market Cap', 'Volume',
                             'Change (1h)', 'Change (24h)', 'Change (7d)', 'uuid') THEN 'unknown_key'
            WHEN json_type IN ('string', 'null') THEN 'expected' ELSE 'wrong_type' END AS status
FROM (
    SELECT sent_at, key, arg_max(type, id) AS type
    FROM messages, json_each(record)
    GROUP BY partition_id, msg_offset, sent_at, key
)
GROUP BY key, json_type
