-- uses: messages
WITH moments AS (
    SELECT collector, quote_time, count(*) AS n, count(*) FILTER (coalesce(price_value, 0) = 0) AS unpriced,
           quote_time > lag(quote_time) OVER (PARTITION BY collector ORDER BY quote_time) + INTERVAL 600 SECOND
               AS after_pause
    FROM messages
    WHERE quote_time IS NOT NULL
    GROUP BY collector, quote_time
)
SELECT collector, min(quote_time) AS session_start, max(quote_time) AS session_end,
       sum(n)::BIGINT AS n_messages, sum(unpriced)::BIGINT AS n_unpriced
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY collector ORDER BY quote_time) AS pauses FROM moments)
GROUP BY collector, pauses
