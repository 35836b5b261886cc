-- uses: ticks
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY collector, coin ORDER BY tick_no)
              - row_number() OVER (PARTITION BY collector, coin, price_value, volume_value ORDER BY tick_no) AS island
    FROM ticks
)
SELECT collector, coin, arg_min(uuid, tick_no) AS first_uuid, min(quote_time) AS run_start,
       max(quote_time) AS run_end, count(*) AS n_ticks, min(dollars) AS price
FROM islands
GROUP BY collector, coin, price_value, volume_value, island
HAVING count(*) >= 3
