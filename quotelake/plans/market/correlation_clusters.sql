-- uses: correlations
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([coin_a, coin_b]) AS coin, unnest([coin_b, coin_a]) AS other
    FROM correlations WHERE correlation >= 0.8
), reach AS (
    SELECT coin, coin AS reached FROM coins_by_size WHERE place <= 500
    UNION
    SELECT reach.coin, other FROM reach JOIN links ON links.coin = reached
)
SELECT coin, min(reached) AS cluster_id, count(*) AS cluster_size,
       (SELECT count(*) FROM links WHERE links.coin = reach.coin) AS n_links
FROM reach
GROUP BY coin
