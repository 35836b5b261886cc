-- uses: ticks
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY coin ORDER BY tick_no)
              - row_number() OVER (PARTITION BY coin, rank_value ORDER BY tick_no) AS island
    FROM ticks
    WHERE rank_value IS NOT NULL
)
SELECT coin, row_number() OVER spells AS spell_no, rank_value AS coin_rank, min(quote_time) AS valid_from,
       lead(min(quote_time)) OVER spells AS valid_to, count(*) AS n_ticks,
       lag(rank_value) OVER spells - rank_value AS places_gained
FROM ranked
GROUP BY coin, rank_value, island
WINDOW spells AS (PARTITION BY coin ORDER BY min(tick_no))
