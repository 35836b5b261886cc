-- uses: daily_caps
SELECT *, row_number() OVER ranked AS place, market_cap / sum(market_cap) OVER day AS market_share,
       sum(market_cap) OVER ranked / sum(market_cap) OVER day AS cumulative_share,
       sum(market_cap ** 2) OVER day / (sum(market_cap) OVER day) ** 2 AS concentration
FROM daily_caps
WINDOW day AS (PARTITION BY quote_day), ranked AS (PARTITION BY quote_day ORDER BY market_cap DESC, coin)
