-- uses: ticks
-- Falls that differ only by the rounding of doubles count as equal.
WITH falls AS (
    SELECT *, max(dollars) OVER (PARTITION BY coin ORDER BY tick_no) AS high, 1 - dollars / high AS fall FROM ticks
), troughs AS (
    SELECT * FROM (SELECT * FROM falls WHERE fall > 0 QUALIFY fall > max(fall) OVER (PARTITION BY coin) - 1e-15)
    QUALIFY tick_no = min(tick_no) OVER (PARTITION BY coin)
)
SELECT coin, coalesce(trough.fall, 0) AS max_drawdown,
       min(ticks.quote_time) FILTER (ticks.dollars = trough.high) AS peak_time, trough.high AS peak_price,
       trough.quote_time AS trough_time, trough.dollars AS trough_price,
       min(ticks.quote_time) FILTER (ticks.tick_no > trough.tick_no AND ticks.dollars >= trough.high) AS recovery_time
FROM ticks LEFT JOIN troughs trough USING (coin)
GROUP BY ALL
