-- uses: archive
WITH RECURSIVE seen AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY quote_time, uuid) AS quote_no
    FROM archive WHERE coin IS NOT NULL AND quote_time IS NOT NULL
), coins AS (
    SELECT coin, min(quote_time) AS first_seen, max(quote_time) AS last_seen, max(quote_no) AS last_no
    FROM seen GROUP BY coin
), aliases AS MATERIALIZED (
    SELECT DISTINCT coin, name FROM seen
), reach AS (
    SELECT coin, coin AS reached FROM coins
    UNION
    SELECT reach.coin, other.coin FROM reach JOIN aliases own ON own.coin = reached JOIN aliases other USING (name)
)
SELECT own.coin, min(reached) AS group_id, count(*) AS group_size, arg_max(reached, other.last_no) AS current_coin,
       own.first_seen, own.last_seen
FROM reach JOIN coins own USING (coin) JOIN coins other ON other.coin = reached
GROUP BY ALL
