-- uses: hourly_closes
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT *, (price_value - lag(price_value) OVER (PARTITION BY coin ORDER BY close_no))::DOUBLE AS move,
           greatest(move, 0) AS gain, greatest(-move, 0) AS loss
    FROM hourly_closes
), averages AS (
    SELECT coin, max(hour_start) AS hour_start, sum(gain) / 14 AS average_gain, sum(loss) / 14 AS average_loss,
           max(close_no) AS close_no
    FROM moves WHERE close_no <= 15 GROUP BY coin HAVING count(*) = 15
    UNION ALL
    SELECT own.coin, own.hour_start, (13 * average_gain + gain) / 14, (13 * average_loss + loss) / 14, own.close_no
    FROM averages JOIN moves own ON own.coin = averages.coin AND own.close_no = averages.close_no + 1
)
SELECT * EXCLUDE (close_no), 100 * average_gain / nullif(average_gain + average_loss, 0) AS rsi FROM averages
