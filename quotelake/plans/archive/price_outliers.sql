-- uses: ticks
-- A median is kept as the sum of the two middle values, which is exact.
WITH centred AS (
    SELECT *, count(*) OVER day AS n_ticks,
           quantile_disc(price_value, 0.5) OVER day - quantile_disc(-price_value, 0.5) OVER day AS median_x2,
           abs(2 * price_value - median_x2) AS distance_x2
    FROM ticks
    WINDOW day AS (PARTITION BY coin, quote_day)
), spread AS (
    SELECT *, quantile_disc(distance_x2, 0.5) OVER day - quantile_disc(-distance_x2, 0.5) OVER day AS deviation_x4
    FROM centred
    WINDOW day AS (PARTITION BY coin, quote_day)
)
SELECT uuid, coin, quote_time, dollars AS price, median_x2::DOUBLE / 2 AS median_price,
       deviation_x4::DOUBLE / 4 AS median_deviation
FROM spread
WHERE n_ticks >= 5 AND distance_x2 > 5 * deviation_x4 AND 50 * distance_x2 > median_x2
