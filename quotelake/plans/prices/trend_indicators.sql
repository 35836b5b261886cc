-- uses: hourly_closes
WITH RECURSIVE trend AS (
    SELECT coin, hour_start, dollars AS close_price, dollars AS ema_12, dollars AS ema_26, 0::DOUBLE AS macd_signal,
           close_no
    FROM hourly_closes WHERE close_no = 1
    UNION ALL
    SELECT own.coin, own.hour_start, dollars,
           2 / 13 * dollars + 11 / 13 * ema_12 AS fast, 2 / 27 * dollars + 25 / 27 * ema_26 AS slow,
           0.2 * (fast - slow) + 0.8 * macd_signal, own.close_no
    FROM trend JOIN hourly_closes own ON own.coin = trend.coin AND own.close_no = trend.close_no + 1
)
SELECT * EXCLUDE (close_no) FROM trend
