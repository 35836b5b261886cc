-- uses: hourly_returns
SELECT isodow(hour_start)::INT AS day_of_week, hour(hour_start)::INT AS hour_of_day, count(*) AS n_returns,
       count(DISTINCT coin) AS n_coins, avg(abs(log_return)) AS mean_abs_return,
       count(*) FILTER (log_return > 0) / count(*) AS up_share, stddev_samp(log_return) AS return_stddev
FROM hourly_returns
GROUP BY ALL
