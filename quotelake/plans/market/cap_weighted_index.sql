-- uses: closing_ticks
WITH baskets AS (
    SELECT quote_day + 1 AS quote_day, coin, dollars AS bought_at, cap_value::DOUBLE AS weight
    FROM closing_ticks
    WHERE cap_value > 0
    QUALIFY row_number() OVER (PARTITION BY quote_day ORDER BY cap_value DESC, coin) <= 20
), days AS (
    SELECT quote_day, count(weight)::INT AS n_members, (count(weight) - count(dollars))::INT AS n_unquoted,
           coalesce(sum(weight * coalesce(dollars / bought_at, 1)) / sum(weight), 1) AS growth
    FROM (SELECT DISTINCT quote_day FROM closing_ticks)
    LEFT JOIN baskets USING (quote_day)
    LEFT JOIN closing_ticks USING (quote_day, coin)
    GROUP BY quote_day
)
SELECT *, 1000 * product(growth) OVER (ORDER BY quote_day) AS index_level FROM days
