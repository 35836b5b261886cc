-- uses: hourly_closes
SELECT coin, closed_at + to_hours(hours_carried) AS hour_start, dollars AS price, hours_carried,
       if(hours_carried = 0, n_ticks, 0) AS n_ticks
FROM (
    SELECT coin, hour_start AS closed_at, dollars, n_ticks, max(hour_start) OVER (PARTITION BY coin) AS last_hour,
           unnest(range(25))::INT AS hours_carried
    FROM hourly_closes
)
WHERE hour_start <= last_hour
QUALIFY hours_carried = min(hours_carried) OVER (PARTITION BY coin, hour_start)
