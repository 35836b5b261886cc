-- uses: messages
WITH timed AS (
    SELECT partition_id,
           epoch_us(max(quote_time) OVER (PARTITION BY partition_id ORDER BY msg_offset)) - epoch_us(quote_time) AS late
    FROM messages
    WHERE quote_time IS NOT NULL
)
SELECT partition_id, wait_seconds, count(*) AS n_messages,
       count(*) FILTER (late > wait_seconds * 1000000::BIGINT) AS n_late,
       n_late / n_messages AS late_share, max(late) / 1e6 AS max_lateness_seconds
FROM (SELECT *, unnest([0, 30, 600, 3600, 86400]) AS wait_seconds FROM timed)
GROUP BY partition_id, wait_seconds
