-- uses: history_versions
SELECT as_of, coin, uuid, coin_rank, price, date_diff('second', start, as_of) AS age_seconds
FROM (SELECT *, try_strptime(start_date, '%Y-%m-%d %H:%M:%S') AS start FROM history_versions)
JOIN generate_series(TIMESTAMP '2025-03-25', TIMESTAMP '2025-04-01', INTERVAL 1 DAY) instants(as_of) ON start <= as_of
WHERE strftime(start, '%Y-%m-%d %H:%M:%S') = start_date
QUALIFY row_number() OVER (
    PARTITION BY as_of, coin ORDER BY start DESC, uuid DESC, price DESC NULLS LAST, coin_rank DESC NULLS LAST
) = 1
