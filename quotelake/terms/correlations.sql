-- uses: hourly_returns, coins_by_size
-- The pairs among the 500 largest coins; `place` is that of the smaller one.
WITH large AS (SELECT * FROM hourly_returns JOIN coins_by_size USING (coin) WHERE place <= 500)
SELECT a.coin AS coin_a, b.coin AS coin_b, greatest(a.place, b.place) AS place,
       count(*) AS n_hours, corr(a.log_return, b.log_return) AS correlation
FROM large a JOIN large b ON a.hour_start = b.hour_start AND a.coin < b.coin
GROUP BY ALL
HAVING count(*) >= 10 AND min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
