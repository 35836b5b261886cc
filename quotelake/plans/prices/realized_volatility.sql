-- uses: hourly_returns
SELECT coin, hour_start::DATE AS quote_day, count(*) AS n_returns, sqrt(sum(log_return ** 2)) AS volatility,
       sqrt(sum(least(log_return, 0) ** 2)) AS downside_volatility, min(log_return) AS worst_return
FROM hourly_returns
GROUP BY ALL
