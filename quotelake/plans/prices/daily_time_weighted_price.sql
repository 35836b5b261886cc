-- uses: ticks
WITH holds AS (
    SELECT *, least(lead(quote_time) OVER (PARTITION BY coin ORDER BY tick_no), quote_time + INTERVAL 1 HOUR) AS until
    FROM ticks
), pieces AS (
    SELECT coin, day, dollars,
           epoch_us(least(until, (day + 1)::TIMESTAMP)) - epoch_us(greatest(quote_time, day::TIMESTAMP)) AS held
    FROM (SELECT *, unnest([quote_day, quote_day + 1]) AS day FROM holds)
)
SELECT coin, day AS quote_day, sum(held) / 1e6 AS covered_seconds, sum(held * dollars) / sum(held) AS weighted_price
FROM pieces
WHERE held > 0
GROUP BY ALL
