-- uses: ticks
WITH ranks AS (SELECT quote_day, coin, arg_max(rank_value, tick_no) AS coin_rank FROM ticks GROUP BY ALL),
     member_days AS (SELECT quote_day FROM ranks WHERE coin_rank BETWEEN 1 AND 20)
SELECT quote_day, coin, if(coin_rank BETWEEN 1 AND 20, 'entered', 'left') AS movement, coin_rank, previous_rank
FROM ranks
FULL JOIN (SELECT quote_day + 1 AS quote_day, coin, coin_rank AS previous_rank FROM ranks) USING (quote_day, coin)
WHERE quote_day IN (FROM member_days) AND quote_day - 1 IN (FROM member_days)
  AND coalesce(coin_rank BETWEEN 1 AND 20, false) != coalesce(previous_rank BETWEEN 1 AND 20, false)
