-- uses: daily_caps
-- A coin is capped if it would exceed the limit even with all larger coins at the limit.
WITH ranked AS (
    SELECT *, greatest(0.1, 1 / count(*) OVER (PARTITION BY quote_day)) AS cap,
           (1 - (row_number() OVER falling - 1) * cap) * market_cap
               / sum(market_cap) OVER (falling ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) > cap AS is_capped
    FROM daily_caps
    WINDOW falling AS (PARTITION BY quote_day ORDER BY market_cap DESC, coin)
)
SELECT quote_day, coin, market_cap, market_cap / sum(market_cap) OVER day AS raw_weight,
       if(is_capped, cap, (1 - cap * count(*) FILTER (is_capped) OVER day) * market_cap
                          / sum(market_cap) FILTER (NOT is_capped) OVER day) AS capped_weight
FROM ranked
WINDOW day AS (PARTITION BY quote_day)
