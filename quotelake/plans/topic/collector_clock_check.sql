-- uses: messages
SELECT collector, sent_at::DATE AS sent_day, count(*) AS n_messages, count(*) FILTER (lag < 0) AS n_from_future,
       count(*) FILTER (lag > 365 * 86400) AS n_ancient, min(lag) AS least_lag_seconds,
       CASE WHEN n_ancient > 0 THEN 'reset' WHEN least_lag_seconds < -1 THEN 'fast' ELSE 'sound' END AS verdict
FROM (SELECT *, (epoch_us(sent_at) - epoch_us(quote_time)) / 1e6 AS lag FROM messages)
WHERE quote_time IS NOT NULL
GROUP BY collector, sent_day
