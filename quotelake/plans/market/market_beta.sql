-- uses: hourly_returns
WITH points AS (
    SELECT own.coin, own.hour_start, own.log_return AS y, avg(other.log_return) AS x
    FROM hourly_returns own JOIN hourly_returns other ON other.hour_start = own.hour_start AND other.coin != own.coin
    GROUP BY ALL
)
SELECT coin, count(*) AS n_hours, regr_slope(y, x) AS beta, regr_intercept(y, x) AS alpha,
       CASE WHEN min(y) < max(y) THEN corr(y, x) ** 2 END AS r_squared
FROM points
GROUP BY coin
HAVING count(*) >= 10 AND var_pop(x) > 1e-12
