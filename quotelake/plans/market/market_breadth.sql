-- uses: ticks
SELECT hour_start, count(*) FILTER (change > 0) AS n_up, count(*) FILTER (change < 0) AS n_down,
       count(*) FILTER (change = 0) AS n_flat, median(change::DOUBLE) AS median_change,
       (sum(sum(sign(change))) OVER (ORDER BY hour_start))::BIGINT AS advance_decline
FROM (SELECT hour_start, coin, arg_max(change_1h_value, tick_no) AS change FROM ticks GROUP BY ALL)
WHERE change IS NOT NULL
GROUP BY hour_start
